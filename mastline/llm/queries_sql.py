"""DuckDB equivalents of the queries in :mod:`mastline.llm.queries` that can be fully expressed in SQL."""

from __future__ import annotations


def _assign_clusters_sql(centroids_table: str) -> str:
    return f"""
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance
    FROM components JOIN {centroids_table} USING (dimension) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1"""


def _update_centroids_sql(centroids_table: str) -> str:
    return f"""
    SELECT cluster, dimension, coalesce((total - (total % size + size) % size) // size, centre)::BIGINT AS centre
    FROM {centroids_table} LEFT JOIN (SELECT cluster, dimension, sum(x) AS total, count(*) AS size
                                FROM ({_assign_clusters_sql(centroids_table)}) JOIN components USING (vec_id) GROUP BY ALL)
                     USING (cluster, dimension)"""


EMBEDDING_CLUSTERS_SQL = f"""
WITH kept AS (
    SELECT vec_id, embedding, row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS lot FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
components AS MATERIALIZED (
    SELECT vec_id, lot, unnest(range(64)) AS dimension, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x FROM kept),
starts AS MATERIALIZED (SELECT lot::INT AS cluster, dimension, x AS centre FROM components WHERE lot < 16),
once AS MATERIALIZED ({_update_centroids_sql("starts")}),
twice AS MATERIALIZED ({_update_centroids_sql("once")}),
thrice AS MATERIALIZED ({_update_centroids_sql("twice")})
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM ({_assign_clusters_sql("thrice")})
JOIN (SELECT cluster, sha256(string_agg(centre, ',' ORDER BY dimension)) AS centroid_sha256 FROM thrice GROUP BY ALL)
USING (cluster)"""

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
uses AS (SELECT doc_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
         FROM docs),
terms AS (
    SELECT lang, term, 1 + 1000000000 * (count(*) + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc_no) >= 10),
shares AS MATERIALIZED (
    SELECT lang, source, term, q, coalesce(times, 0) AS n,
           1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN terms USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS times FROM uses GROUP BY ALL) USING (lang, source, term)),
items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p))::BIGINT AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source != b.source
    GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT
              FROM shares WHERE n > 0 AND p > q)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10"""
