"""DuckDB statements of what the jobs return, used to test them.

Each statement reads the input tables as views under their table names.
Static statements live in ``sql/<name>.sql``; ``{fragment}`` placeholders
name shared fragments in the same folder.  Iterative jobs (k-means) have
generated statements that unroll every assignment round as a materialised
CTE; rounds after a fixed point change nothing.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENTS = {"valid": "valid_measurements", "scaled": "scaled_measurements",
             "corpus": "corpus_lines", "clean": "clean_corpus", "occurrences": "token_occurrences",
             "counts": "token_counts", "vocab": "vocabulary", "encoded": "encoded_corpus",
             "ordered": "corpus_order", "padded": "batch_padded", "bigrams": "bigram_counts",
             "probs": "next_token_probs", "topk": "top_k_probs", "parsed": "parsed_csv"}
_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def expand(text: str) -> str:
    def sub(m: re.Match) -> str:
        name = m.group(1)
        if name not in FRAGMENTS:
            return m.group(0)
        return expand((SQL_DIR / f"{FRAGMENTS[name]}.sql").read_text().strip().rstrip(";"))
    return _PLACEHOLDER.sub(sub, text)


def load(name: str) -> str:
    return expand((SQL_DIR / f"{name}.sql").read_text())


def available() -> list[str]:
    skip = set(FRAGMENTS.values()) - {"corpus_lines", "clean_corpus"}
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in skip)


def unrolled_l1_kmeans(points_sql: str, seeds_sql: str, dims: int, iters: int = 10, tag: str = "") -> list[str]:
    """CTEs of an unrolled Manhattan k-means.

    ``points_sql`` yields (id, x0..); ``seeds_sql`` yields (cluster_id, x0..).
    Defines ``{tag}stop(it, conv)``, ``{tag}A(it, id, cluster_id)``,
    ``{tag}C(it, cluster_id, x0..)`` (centres after update ``it``),
    ``{tag}U(it, cluster_id, x0..)`` (centres used by assignment ``it``) and
    ``{tag}G(it, cluster_id, size, total)``.
    """
    t = tag
    xs = [f"x{j}" for j in range(dims)]
    cols = ", ".join(xs)
    ctes = [f"{t}p AS MATERIALIZED ({points_sql})", f"{t}c1 AS MATERIALIZED ({seeds_sql})"]
    for i in range(1, iters + 1):
        dist = " + ".join(f"abs(p.{x} - c.{x})" for x in xs)
        ctes.append(f"{t}a{i} AS MATERIALIZED (SELECT id, arg_min(cluster_id, (dist, cluster_id)) AS cluster_id, min(dist) AS dist "
                    f"FROM (SELECT p.id, c.cluster_id, {dist} AS dist FROM {t}p p, {t}c{i} c) GROUP BY id)")
        means = ", ".join(f"round(avg(p.{x}), 9) AS {x}" for x in xs)
        ctes.append(f"{t}g{i} AS MATERIALIZED (SELECT a.cluster_id, count(*) AS size, sum(a.dist) AS total, {means} "
                    f"FROM {t}a{i} a JOIN {t}p p USING (id) GROUP BY a.cluster_id)")
        keep = ", ".join(f"CASE WHEN g.size IS NULL THEN c.{x} ELSE g.{x} END AS {x}" for x in xs)
        ctes.append(f"{t}c{i + 1} AS MATERIALIZED (SELECT c.cluster_id, {keep} FROM {t}c{i} c LEFT JOIN {t}g{i} g USING (cluster_id))")
    conv = " UNION ALL ".join(
        f"SELECT {i} AS it, (SELECT count(*) FROM (SELECT {cols} FROM {t}c{i + 1} EXCEPT ALL SELECT {cols} FROM {t}c{i})) = 0 AS conv"
        for i in range(1, iters + 1))
    ctes.append(f"{t}V AS ({conv})")
    ctes.append(f"{t}stop AS (SELECT coalesce(min(it) FILTER (WHERE conv), {iters}) AS it, "
                f"coalesce(bool_or(conv), false) AS conv FROM {t}V)")
    ctes.append(f"{t}A AS (" + " UNION ALL ".join(f"SELECT {i} AS it, id, cluster_id FROM {t}a{i}" for i in range(1, iters + 1)) + ")")
    ctes.append(f"{t}C AS (" + " UNION ALL ".join(f"SELECT {i} AS it, cluster_id, {cols} FROM {t}c{i + 1}" for i in range(1, iters + 1)) + ")")
    ctes.append(f"{t}U AS (" + " UNION ALL ".join(f"SELECT {i} AS it, cluster_id, {cols} FROM {t}c{i}" for i in range(1, iters + 1)) + ")")
    ctes.append(f"{t}G AS (" + " UNION ALL ".join(f"SELECT {i} AS it, cluster_id, size, total FROM {t}g{i}" for i in range(1, iters + 1)) + ")")
    return ctes


def l1_members_sql(tag: str, dims: int) -> str:
    """(id, cluster_id, distance to the returned centre) of the last assignment."""
    t = tag
    dist = " + ".join(f"abs(p.x{j} - c.x{j})" for j in range(dims))
    return (f"SELECT a.id, a.cluster_id, {dist} AS distance FROM {t}A a JOIN {t}stop s ON a.it = s.it "
            f"JOIN {t}p p ON p.id = a.id JOIN {t}C c ON c.it = s.it AND c.cluster_id = a.cluster_id")


def l1_report_sql(tag: str, dims: int) -> str:
    t = tag
    center = "[" + ", ".join(f"c.x{j}" for j in range(dims)) + "]"
    return (f"SELECT c.cluster_id::INT AS cluster_id, coalesce(m.size, 0) AS size, {center} AS center, "
            f"coalesce(m.total, 0.0) AS total_distance, s.it::INT AS iterations, s.conv AS converged "
            f"FROM {t}C c JOIN {t}stop s ON c.it = s.it "
            f"LEFT JOIN (SELECT cluster_id, count(*) AS size, sum(distance) AS total FROM {t}M GROUP BY cluster_id) m "
            f"ON m.cluster_id = c.cluster_id")


MEASURE_POINTS = "SELECT measure_id AS id, breed, sh AS x0, sw AS x1 FROM ({scaled})"
FIRST_THREE = "SELECT (row_number() OVER (ORDER BY id) - 1)::INT AS cluster_id, x0, x1 FROM (SELECT * FROM {p} ORDER BY id LIMIT {k})"


def _with(ctes: list[str], body: str) -> str:
    return expand("WITH " + ",\n".join(ctes) + "\n" + body)


def kmeans_l1_measurements_sql(seeds: str | None = None, k: int = 3) -> str:
    ctes = unrolled_l1_kmeans(MEASURE_POINTS, seeds or FIRST_THREE.format(p="p", k=k), 2)
    ctes.append("M AS (" + l1_members_sql("", 2) + ")")
    return _with(ctes, l1_report_sql("", 2))


def kmeans_l1_members_sql() -> str:
    ctes = unrolled_l1_kmeans(MEASURE_POINTS, FIRST_THREE.format(p="p", k=3), 2)
    ctes.append("M AS (" + l1_members_sql("", 2) + ")")
    return _with(ctes, "SELECT M.id AS measure_id, M.cluster_id::INT AS cluster_id, p.x0 AS scaled_height, "
                       "p.x1 AS scaled_weight, M.distance FROM M JOIN p USING (id)")


def cluster_centers_sql() -> str:
    ctes = unrolled_l1_kmeans(MEASURE_POINTS, FIRST_THREE.format(p="p", k=3), 2)
    return _with(ctes, "SELECT C.cluster_id::INT AS cluster_id, d.dim::INT AS dim, "
                       "CASE WHEN d.dim = 0 THEN C.x0 ELSE C.x1 END AS value "
                       "FROM C JOIN stop s ON C.it = s.it, (SELECT unnest([0, 1]) AS dim) d")


def kmeans_trace_sql() -> str:
    ctes = unrolled_l1_kmeans(MEASURE_POINTS, FIRST_THREE.format(p="p", k=3), 2)
    return _with(ctes, "SELECT U.it::INT AS iteration, U.cluster_id::INT AS cluster_id, [U.x0, U.x1] AS center, "
                       "coalesce(G.size, 0) AS size, coalesce(G.total, 0.0) AS total_distance, V.conv AS converged "
                       "FROM U JOIN stop s ON U.it <= s.it JOIN V ON V.it = U.it "
                       "LEFT JOIN G ON G.it = U.it AND G.cluster_id = U.cluster_id")


def cluster_breed_mix_sql() -> str:
    ctes = unrolled_l1_kmeans(MEASURE_POINTS, FIRST_THREE.format(p="p", k=3), 2)
    ctes.append("M AS (" + l1_members_sql("", 2) + ")")
    ctes.append("B AS (SELECT M.cluster_id::INT AS cluster_id, lower(regexp_replace(p.breed, '^\\s+|\\s+$', '', 'g')) AS breed_key "
                "FROM M JOIN p USING (id))")
    return _with(ctes, "SELECT cluster_id, breed_key, count(*) AS n, "
                       "count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS share FROM B GROUP BY cluster_id, breed_key")


def kmeans_k_sweep_sql(ks: range = range(2, 9)) -> str:
    ctes: list[str] = []
    bodies = []
    for k in ks:
        t = f"k{k}_"
        ctes += unrolled_l1_kmeans(MEASURE_POINTS, FIRST_THREE.format(p=f"{t}p", k=k), 2, tag=t)
        ctes.append(f"{t}M AS (" + l1_members_sql(t, 2) + ")")
        bodies.append(
            f"SELECT {k} AS k, (SELECT sum(distance) FROM {t}M) AS total_distance, s.it::INT AS iterations, s.conv AS converged, "
            f"({k} - (SELECT count(DISTINCT cluster_id) FROM {t}M))::INT AS empty_clusters FROM {t}stop s")
    return _with(ctes, " UNION ALL ".join(bodies))


KMEANSPP_SEEDS = """
SELECT 0 AS cluster_id, id, x0, x1, NULL::DOUBLE AS w FROM (
  SELECT arg_min(id, (key, id)) AS id FROM (
    SELECT id, -ln(((('0x' || substr(md5('1:pp:0:' || id::VARCHAR), 1, 8))::BIGINT + 0.5) / 4294967296.0)) AS key FROM p)
) JOIN p USING (id)
"""


def _pp_round(r: int, prev: str) -> str:
    return f"""
SELECT {r} AS cluster_id, id, x0, x1, w FROM (
  SELECT arg_min(id, (key, id)) AS id, arg_min(w, (key, id)) AS w FROM (
    SELECT p.id, min(abs(p.x0 - c.x0) + abs(p.x1 - c.x1)) AS w,
           -ln(((('0x' || substr(md5('1:pp:{r}:' || p.id::VARCHAR), 1, 8))::BIGINT + 0.5) / 4294967296.0)) / min(abs(p.x0 - c.x0) + abs(p.x1 - c.x1)) AS key
    FROM p, ({prev}) c WHERE p.id NOT IN (SELECT id FROM ({prev})) GROUP BY p.id HAVING min(abs(p.x0 - c.x0) + abs(p.x1 - c.x1)) > 0)
) JOIN p USING (id)
"""


def kmeanspp_seeds_ctes() -> list[str]:
    return [
        f"p AS MATERIALIZED ({MEASURE_POINTS})",
        f"s0 AS MATERIALIZED ({KMEANSPP_SEEDS})",
        f"s1 AS MATERIALIZED ({_pp_round(1, 'SELECT * FROM s0')})",
        f"s2 AS MATERIALIZED ({_pp_round(2, 'SELECT * FROM s0 UNION ALL SELECT * FROM s1')})",
        "seeds AS (SELECT * FROM s0 UNION ALL SELECT * FROM s1 UNION ALL SELECT * FROM s2)",
    ]


def kmeanspp_init_sql() -> str:
    return _with(kmeanspp_seeds_ctes(), "SELECT cluster_id::INT AS cluster_id, id AS measure_id, [x0, x1] AS center, w AS weight FROM seeds")


def kmeanspp_l1_measurements_sql() -> str:
    seeds = kmeanspp_seeds_ctes()
    ctes = seeds[1:]
    ctes = [seeds[0]] + ctes + unrolled_l1_kmeans("SELECT id, x0, x1 FROM p", "SELECT cluster_id, x0, x1 FROM seeds", 2, tag="q")
    ctes.append("qM AS (" + l1_members_sql("q", 2) + ")")
    return _with(ctes, l1_report_sql("q", 2))


def seeding_agreement_sql() -> str:
    seeds = kmeanspp_seeds_ctes()
    ctes = seeds + unrolled_l1_kmeans("SELECT id, x0, x1 FROM p", FIRST_THREE.format(p="ap", k=3), 2, tag="a")
    ctes += unrolled_l1_kmeans("SELECT id, x0, x1 FROM p", "SELECT cluster_id, x0, x1 FROM seeds", 2, tag="q")
    ctes.append("aM AS (" + l1_members_sql("a", 2) + ")")
    ctes.append("qM AS (" + l1_members_sql("q", 2) + ")")
    return _with(ctes, "SELECT a.cluster_id::INT AS first_ids_cluster, q.cluster_id::INT AS kmeanspp_cluster, count(*) AS n "
                       "FROM aM a JOIN qM q USING (id) GROUP BY ALL")


def centers_converged_sql() -> str:
    ctes = unrolled_l1_kmeans(MEASURE_POINTS, FIRST_THREE.format(p="p", k=3), 2, iters=1)
    return _with(ctes, "SELECT (SELECT conv FROM V WHERE it = 1) AS converged, "
                       "(SELECT count(*) FROM c1 JOIN c2 USING (cluster_id) WHERE NOT (c1.x0 = c2.x0 AND c1.x1 = c2.x1))::INT AS changed")


def kmeans_l1_vectors_sql() -> str:
    valid = ("SELECT vec_id, features FROM labeled_vectors WHERE features IS NOT NULL AND len(features) = 4 "
             "AND NOT list_bool_or(list_transform(features, lambda e: e IS NULL OR isnan(e)))")
    med_aggs = ", ".join(f"median(features[{j + 1}]) AS m{j}" for j in range(4))
    mad_aggs = ", ".join(f"avg(abs(features[{j + 1}] - m{j})) AS a{j}" for j in range(4))
    cols = ", ".join(f"CASE WHEN a{j} = 0 THEN 0.0 ELSE (features[{j + 1}] - m{j}) / a{j} END AS x{j}" for j in range(4))
    points = f"SELECT vec_id AS id, {cols} FROM vv, (SELECT {med_aggs} FROM vv) mm, (SELECT {mad_aggs} FROM vv, (SELECT {med_aggs} FROM vv)) aa"
    seeds = "SELECT (row_number() OVER (ORDER BY id) - 1)::INT AS cluster_id, x0, x1, x2, x3 FROM (SELECT * FROM p ORDER BY id LIMIT 3)"
    ctes = [f"vv AS MATERIALIZED ({valid})"] + unrolled_l1_kmeans(points, seeds, 4)
    ctes.append("M AS (" + l1_members_sql("", 4) + ")")
    return _with(ctes, l1_report_sql("", 4))


GENERATED = {
    "kmeans_l1_measurements": kmeans_l1_measurements_sql,
    "kmeans_l1_members": kmeans_l1_members_sql,
    "kmeans_trace": kmeans_trace_sql,
    "cluster_centers": cluster_centers_sql,
    "cluster_breed_mix": cluster_breed_mix_sql,
    "kmeans_k_sweep": kmeans_k_sweep_sql,
    "kmeanspp_init": kmeanspp_init_sql,
    "kmeanspp_l1_measurements": kmeanspp_l1_measurements_sql,
    "centers_converged": centers_converged_sql,
    "seeding_agreement": seeding_agreement_sql,
    "kmeans_l1_vectors": kmeans_l1_vectors_sql,
}


def statement(name: str) -> str:
    if name in GENERATED:
        return GENERATED[name]()
    return load(name)


def all_statements() -> dict[str, str]:
    out = {n: load(n) for n in available()}
    out.update({n: f() for n, f in GENERATED.items()})
    return out
