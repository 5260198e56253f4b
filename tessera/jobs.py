"""Every job of the library by name, and a command line to run one.

    python -m tessera JOB INPUT_FOLDER [--set NAME=VALUE ...] [--show N] [--output PATH]

A job takes a SparkSession and the folder holding the input tables
(``verse_lines.parquet``, ``measurements.parquet`` and so on) and returns a
DataFrame.  Many take settings as further arguments, all with a default.
"""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import clustering, corpus, ingest, language_model, pages, vectors
from tessera.streaming import verse as streams

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    "assemble_features": clustering.assemble_features,
    "column_median": clustering.column_median,
    "mean_abs_deviation": clustering.mean_abs_deviation,
    "robust_standardize": clustering.robust_standardize,
    "robust_standardize_approx": clustering.robust_standardize_approx,
    "center_distances": clustering.center_distances,
    "assign_nearest_center": clustering.assign_nearest_center,
    "nearest_center_distance": clustering.nearest_center_distance,
    "update_centers": clustering.update_centers,
    "centers_converged": clustering.centers_converged,
    "sample_initial_centers": clustering.sample_initial_centers,
    "seed_weights": clustering.seed_weights,
    "weighted_sample": clustering.weighted_sample,
    "kmeanspp_init": clustering.kmeanspp_init,
    "kmeans_l1_measurements": clustering.kmeans_l1_measurements,
    "kmeans_l1_members": clustering.kmeans_l1_members,
    "kmeanspp_l1_measurements": clustering.kmeanspp_l1_measurements,
    "kmeans_trace": clustering.kmeans_trace,
    "cluster_measure_files": clustering.cluster_measure_files,
    "label_new_measurements": clustering.label_new_measurements,
    "cluster_centers": clustering.cluster_centers,
    "seeding_agreement": clustering.seeding_agreement,
    "kmeans_k_sweep": clustering.kmeans_k_sweep,
    "breed_medians": clustering.breed_medians,
    "cluster_breed_mix": clustering.cluster_breed_mix,
    "labeled_vectors_validate": vectors.labeled_vectors_validate,
    "species_scatter_points": vectors.species_scatter_points,
    "kmeans_l2_predict": vectors.kmeans_l2_predict,
    "kmeans_l2_species": vectors.kmeans_l2_species,
    "cluster_species_crosstab": vectors.cluster_species_crosstab,
    "kmeans_l1_vectors": vectors.kmeans_l1_vectors,
    "name_unlabeled_specimens": vectors.name_unlabeled_specimens,
    "corpus_lines": corpus.corpus_lines,
    "normalize_delimiter": corpus.normalize_delimiter,
    "filter_single_delimiter": corpus.filter_single_delimiter,
    "extract_body": corpus.extract_body,
    "filter_blocklist": corpus.filter_blocklist,
    "filter_max_length": corpus.filter_max_length,
    "clean_corpus": corpus.clean_corpus,
    "char_tokenize": corpus.char_tokenize,
    "token_frequencies": corpus.token_frequencies,
    "filter_min_frequency": corpus.filter_min_frequency,
    "build_vocabulary": corpus.build_vocabulary,
    "token_to_id": corpus.token_to_id,
    "encode_corpus": corpus.encode_corpus,
    "decode_corpus": corpus.decode_corpus,
    "pad_sequences": corpus.pad_sequences,
    "assign_batches": corpus.assign_batches,
    "pad_to_batch_max": corpus.pad_to_batch_max,
    "shift_targets": corpus.shift_targets,
    "one_hot_targets": corpus.one_hot_targets,
    "dataset_stats": corpus.dataset_stats,
    "training_settings_sweep": corpus.training_settings_sweep,
    "shuffled_epochs": corpus.shuffled_epochs,
    "corpus_quality_report": corpus.corpus_quality_report,
    "prompt_coverage": corpus.prompt_coverage,
    "distinct_chars_approx": corpus.distinct_chars_approx,
    "heavy_tokens_approx": corpus.heavy_tokens_approx,
    "prepare_training_batches": corpus.prepare_training_batches,
    "lm_fit": language_model.lm_fit,
    "lm_next_token": language_model.lm_next_token,
    "top_k_tokens": language_model.top_k_tokens,
    "renormalize_top_k": language_model.renormalize_top_k,
    "lm_cross_entropy": language_model.lm_cross_entropy,
    "lm_loss_by_shard": language_model.lm_loss_by_shard,
    "select_best_model": language_model.select_best_model,
    "lm_cross_validate": language_model.lm_cross_validate,
    "model_save_load": language_model.model_save_load,
    "lm_train_save": language_model.lm_train_save,
    "generate_acrostic": language_model.generate_acrostic,
    "acrostic_requests": language_model.acrostic_requests,
    "acrostic_review": language_model.acrostic_review,
    "train_select_preview": language_model.train_select_preview,
    "measure_csv_ingest": ingest.measure_csv_ingest,
    "measurement_merge": ingest.measurement_merge,
    "corpus_ingest": ingest.corpus_ingest,
    "corpus_stream_ingest": streams.corpus_stream_ingest,
    "token_counts_stream": streams.token_counts_stream,
    "prompt_stream_generate": streams.prompt_stream_generate,
    "label_documents_by_site": pages.label_documents_by_site,
}


def settings(name: str) -> dict[str, Any]:
    """The settings that a job takes, with their defaults."""
    return {p.name: p.default for p in list(inspect.signature(JOBS[name]).parameters.values())[2:]}


def parse_settings(name: str, given: Iterable[str]) -> dict[str, Any]:
    """``NAME=VALUE`` texts as arguments of a job.

    Values are JSON (``5``, ``0.5``, ``["a.csv"]``); text needs no quotes.  A name that the job
    doesn't take, or a value that isn't of its default's kind, is a ValueError.
    """
    known, found = settings(name), {}
    for text in given:
        key, equals, value = text.partition("=")
        if not equals or key not in known:
            raise ValueError(f"{name} takes {', '.join(known) or 'no settings'}; got {text!r}")
        default = known[key]
        if isinstance(default, str):
            found[key] = value
            continue
        try:
            found[key] = json.loads(value)
        except json.JSONDecodeError:
            raise ValueError(f"{key} needs a value such as {default!r}; got {value!r}") from None
        number = isinstance(default, (int, float))
        fits = type(found[key]) in ((int,) if isinstance(default, int) else (int, float)) if number else isinstance(found[key], list)
        if not fits:
            raise ValueError(f"{key} needs {'a number' if number else 'a list'}; got {value!r}")
    return found
