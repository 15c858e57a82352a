-- Each document's size beside its source's size and target: weights 5, 2, 1 share 150%, at most twice each source.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), weighed AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    -- What a unit of weight would earn if just the sources before this one were at their limit.
    SELECT *, (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER so_far - source_size))
              / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM weighed WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
), aimed AS (
    SELECT source, source_size, least(2 * source_size, weight * max(level) OVER ())::DOUBLE AS target FROM levels
)
SELECT doc_id, size, source_size, target FROM sized JOIN aimed ON sized.source IS NOT DISTINCT FROM aimed.source
