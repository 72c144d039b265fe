"""DuckDB reference queries for the exact (non-approximate) jobs in :mod:`tastetrail.plans.neighbors`."""

from tastetrail.plans.inputs_sql import HOLDOUT, VALID_RATINGS, neighbor_graph_sql

TRAIN_GRAPH = f"{HOLDOUT}, {neighbor_graph_sql('train')}"

SEQUENCE_SIMILARITY_JOIN = (
    f"WITH {TRAIN_GRAPH} SELECT target_id, neighbor_id, distance, similarity FROM edges"
)

ALL_PAIRS_SIMILARITY_HISTOGRAM = f"""
WITH {TRAIN_GRAPH}
SELECT bucket::INTEGER AS bucket,
       if(bucket = 0,
          (SELECT count(*) * count(*) FROM sequences) - (SELECT count(*) FROM edges),
          (SELECT count(*) FROM edges
           WHERE 20 * (length - distance) BETWEEN (bucket - 1) * length + 1 AND bucket * length)) AS n_pairs
FROM range(21) AS buckets(bucket)
"""

NEIGHBOR_LISTS = f"""
WITH {TRAIN_GRAPH}
SELECT target_id, list(neighbor_id ORDER BY neighbor_id) AS neighbors, count(*) AS n_neighbors
FROM edges GROUP BY target_id
"""

CLOSE_SEQUENCE_PAIRS = f"""
WITH {VALID_RATINGS}, {neighbor_graph_sql("usable")}
SELECT target_id AS user_a, neighbor_id AS user_b, distance, similarity
FROM edges WHERE target_id < neighbor_id AND 2 * distance < length
"""

TOP_SIMILAR_USERS = f"""
WITH {TRAIN_GRAPH}
SELECT target_id AS user_id,
       row_number() OVER (PARTITION BY target_id ORDER BY similarity DESC, neighbor_id)::INTEGER AS place,
       neighbor_id, similarity
FROM edges WHERE target_id <> neighbor_id QUALIFY place <= 10
"""

ORDER_VERSUS_OVERLAP = f"""
WITH {TRAIN_GRAPH}
SELECT ((10 * n_shared - 1) // n_either + 1)::INTEGER AS overlap_decile, count(*) AS n_pairs,
       count(*) FILTER (distance < length) AS n_neighbor_pairs,
       avg(n_shared / n_either) AS mean_overlap, avg(1 - distance / length) AS mean_similarity
FROM sharing WHERE target_id < neighbor_id GROUP BY overlap_decile
"""
