"""DataFrame operators: statistics, scaling, clustering, text and models."""
