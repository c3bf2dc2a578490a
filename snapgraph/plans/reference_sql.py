"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant runs over the input tables registered as views under their own
names (``snapshot_edges``, ``snapshot_files``, ...).  The tests compare the
Spark queries with these statements on small tables.  Integer sums are cast to
BIGINT and divisions guarded with NULLIF, as DuckDB widens sums and gives NaN
for 0/0.
"""

# Clean edges: snapshot from the file-name date, rows with a null endpoint dropped.
_EDGES = """
edges AS (
  SELECT regexp_extract(source_file, '-date-([^/]*?)-file-id-[^/]*$', 1) AS snapshot,
         src_id AS src, dst_id AS dst, value_satoshi, value_usd, source_file
  FROM snapshot_edges
  WHERE src_id IS NOT NULL AND dst_id IS NOT NULL
)"""

_DEGREES = """
ends AS (
  SELECT snapshot, src AS id, 0 AS i, 1 AS o FROM edges
  UNION ALL SELECT snapshot, dst AS id, 1 AS i, 0 AS o FROM edges
),
deg AS (
  SELECT snapshot, id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree,
         CAST(sum(i) + sum(o) AS BIGINT) AS degree
  FROM ends GROUP BY snapshot, id
)"""

_TRIANGLES = """
und AS (
  SELECT DISTINCT snapshot, least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst
),
tri AS (
  SELECT x.snapshot, x.a AS p, x.b AS q, y.b AS r
  FROM und x JOIN und y ON x.snapshot = y.snapshot AND x.a = y.a AND x.b < y.b
  JOIN und z ON z.snapshot = x.snapshot AND z.a = x.b AND z.b = y.b
),
tcount AS (
  SELECT snapshot, id, count(*) AS t FROM (
    SELECT snapshot, p AS id FROM tri UNION ALL SELECT snapshot, q FROM tri UNION ALL SELECT snapshot, r FROM tri
  ) GROUP BY snapshot, id
),
vm AS (
  SELECT d.snapshot, d.id, d.in_degree, d.out_degree, d.degree,
         CAST(coalesce(t.t, 0) AS BIGINT) AS triangles_count,
         CAST(d.degree AS DOUBLE) * (CAST(d.degree AS DOUBLE) - 1) / 2 AS triangles_max_count,
         coalesce(CAST(coalesce(t.t, 0) AS DOUBLE)
                  / nullif(CAST(d.degree AS DOUBLE) * (CAST(d.degree AS DOUBLE) - 1) / 2, 0), 0) AS lcc
  FROM deg d LEFT JOIN tcount t ON d.snapshot = t.snapshot AND d.id = t.id
)"""

SNAPSHOT_VERTICES_SQL = f"""
WITH {_EDGES}
SELECT DISTINCT snapshot, id FROM (
  SELECT snapshot, src AS id FROM edges UNION ALL SELECT snapshot, dst FROM edges)
"""

VERTEX_DEGREES_SQL = f"""
WITH {_EDGES}, {_DEGREES}
SELECT snapshot, id, in_degree, out_degree, degree FROM deg
"""

GRAPH_SIZE_SQL = f"""
WITH {_EDGES}
SELECT snapshot, CAST(count(DISTINCT id) AS BIGINT) AS vertices,
       CAST(sum(e) AS BIGINT) AS edges
FROM (SELECT snapshot, src AS id, 1 AS e FROM edges UNION ALL SELECT snapshot, dst, 0 FROM edges)
GROUP BY snapshot
"""

TRIANGLE_COUNTS_SQL = f"""
WITH {_EDGES}, {_DEGREES}, {_TRIANGLES}
SELECT vm.snapshot, vm.id, vm.triangles_count AS triangles FROM vm
"""

LOCAL_CLUSTERING_SQL = f"""
WITH {_EDGES}, {_DEGREES}, {_TRIANGLES}
SELECT snapshot, id, triangles_count, degree, triangles_max_count, lcc FROM vm
"""

GRAPH_SUMMARY_SQL = f"""
WITH {_EDGES}, {_DEGREES}, {_TRIANGLES}
SELECT snapshot,
       sum(triangles_count) / nullif(sum(triangles_max_count), 0) AS global_cc,
       avg(lcc) AS average_cc,
       sum(out_degree) / nullif(CAST(count(*) AS DOUBLE) * (count(*) - 1), 0) AS density
FROM vm GROUP BY snapshot
"""

DEGREE_DISTRIBUTION_SQL = f"""
WITH {_EDGES}, {_DEGREES}
SELECT snapshot, degree, CAST(count(*) AS BIGINT) AS vertices FROM deg GROUP BY snapshot, degree
"""

WEIGHTED_DEGREES_SQL = f"""
WITH {_EDGES}
SELECT snapshot, id,
       CAST(coalesce(sum(CASE WHEN side = 'in' THEN value_satoshi END), 0) AS BIGINT) AS in_satoshi,
       CAST(coalesce(sum(CASE WHEN side = 'out' THEN value_satoshi END), 0) AS BIGINT) AS out_satoshi,
       coalesce(sum(CASE WHEN side = 'in' THEN value_usd END), 0.0) AS in_usd,
       coalesce(sum(CASE WHEN side = 'out' THEN value_usd END), 0.0) AS out_usd
FROM (SELECT snapshot, dst AS id, 'in' AS side, value_satoshi, value_usd FROM edges
      UNION ALL SELECT snapshot, src, 'out', value_satoshi, value_usd FROM edges)
GROUP BY snapshot, id
"""

METRIC_VALUES_SQL = f"""
WITH {_EDGES}, {_DEGREES}, {_TRIANGLES},
long AS (
  UNPIVOT (SELECT snapshot, id, CAST(in_degree AS DOUBLE) AS in_degree, CAST(out_degree AS DOUBLE) AS out_degree,
                  CAST(degree AS DOUBLE) AS degree, CAST(triangles_count AS DOUBLE) AS triangles_count,
                  triangles_max_count, lcc FROM vm)
  ON in_degree, out_degree, degree, triangles_count, triangles_max_count, lcc
  INTO NAME metric VALUE value
)
SELECT snapshot, id, metric, value FROM long WHERE value IS NOT NULL AND value <> 0 AND value < 5000
"""

METRIC_STATS_SQL = f"""
WITH mv AS ({METRIC_VALUES_SQL})
SELECT snapshot, metric, CAST(count(*) AS BIGINT) AS n, avg(value) AS mean, median(value) AS median
FROM mv GROUP BY snapshot, metric
"""

TEXTBOOK_CLUSTERING_SQL = f"""
WITH {_EDGES}, {_DEGREES}, {_TRIANGLES},
k AS (
  SELECT snapshot, id, count(*) AS k FROM (
    SELECT snapshot, a AS id FROM und UNION ALL SELECT snapshot, b FROM und) GROUP BY snapshot, id
)
SELECT vm.snapshot, vm.id, CAST(coalesce(k.k, 0) AS BIGINT) AS neighbours, vm.triangles_count AS triangles,
       CASE WHEN coalesce(k.k, 0) < 2 THEN 0.0
            ELSE vm.triangles_count / (CAST(k.k AS DOUBLE) * (k.k - 1) / 2) END AS lcc
FROM vm LEFT JOIN k ON vm.snapshot = k.snapshot AND vm.id = k.id
"""

READ_SNAPSHOT_EDGES_SQL = f"""
WITH {_EDGES}
SELECT regexp_extract(source_file, '(^|/)(year|hour)/[^/]*$', 2) AS resolution, snapshot, src, dst,
       value_satoshi, value_usd
FROM edges
"""

SNAPSHOT_CATALOG_SQL = """
WITH f AS (
  SELECT file_path, resolution,
         regexp_extract(file_path, '-date-([^/]*?)-file-id-[^/]*$', 1) AS snapshot FROM snapshot_files
)
SELECT file_path, resolution, snapshot,
       CAST(dense_rank() OVER (PARTITION BY resolution ORDER BY snapshot) - 1 AS INTEGER) AS snapshot_index,
       CASE WHEN resolution = 'year'
            THEN 'year-' || lpad(CAST(dense_rank() OVER (PARTITION BY resolution ORDER BY snapshot) - 1 AS VARCHAR), 2, '0')
            ELSE resolution || '-' || lpad(CAST(dense_rank() OVER (PARTITION BY resolution ORDER BY snapshot) - 1 AS VARCHAR), 6, '0')
       END AS label
FROM f
"""

_RES_EDGES = """
redges AS (
  SELECT regexp_extract(source_file, '(^|/)(year|hour)/[^/]*$', 2) AS resolution, * FROM edges
)"""

AMOUNT_DISTRIBUTION_SQL = f"""
WITH {_EDGES}
SELECT snapshot,
       CAST(CASE WHEN value_satoshi = 0 THEN -1 ELSE length(CAST(value_satoshi AS VARCHAR)) - 1 END AS INTEGER) AS decade,
       CAST(count(*) AS BIGINT) AS edges, CAST(sum(value_satoshi) AS BIGINT) AS satoshi_total
FROM edges WHERE value_satoshi IS NOT NULL GROUP BY 1, 2
"""

SNAPSHOT_VOLUME_SQL = f"""
WITH {_EDGES}
SELECT snapshot, CAST(count(*) AS BIGINT) AS edges, CAST(coalesce(sum(value_satoshi), 0) AS BIGINT) AS satoshi_total,
       sum(value_usd) AS usd_total,
       CAST(count(*) - count(value_satoshi) AS BIGINT) AS null_satoshi_rows,
       CAST(count(*) - count(value_usd) AS BIGINT) AS null_usd_rows
FROM edges GROUP BY snapshot
"""

RECIPROCITY_SQL = f"""
WITH {_EDGES},
p AS (SELECT DISTINCT snapshot, src, dst FROM edges WHERE src <> dst),
r AS (SELECT p.snapshot, p.src, p.dst, EXISTS (SELECT 1 FROM p q WHERE q.snapshot = p.snapshot AND q.src = p.dst AND q.dst = p.src) AS rec FROM p)
SELECT snapshot, CAST(count(*) AS BIGINT) AS pairs, CAST(count(*) FILTER (WHERE rec) AS BIGINT) AS reciprocated,
       count(*) FILTER (WHERE rec) / count(*) AS reciprocity
FROM r GROUP BY snapshot
"""

_PREV = """
snaps AS (SELECT DISTINCT resolution, snapshot FROM redges),
prev AS (SELECT resolution, snapshot, lag(snapshot) OVER (PARTITION BY resolution ORDER BY snapshot) AS previous_snapshot FROM snaps)"""

EDGE_OVERLAP_SQL = f"""
WITH {_EDGES}, {_RES_EDGES}, {_PREV},
p AS (SELECT DISTINCT snapshot, src, dst FROM redges),
cnt AS (SELECT snapshot, count(*) AS n FROM p GROUP BY snapshot),
sh AS (
  SELECT pr.snapshot, count(*) AS shared FROM prev pr
  JOIN p a ON a.snapshot = pr.snapshot JOIN p b ON b.snapshot = pr.previous_snapshot AND a.src = b.src AND a.dst = b.dst
  GROUP BY pr.snapshot
)
SELECT pr.snapshot, pr.previous_snapshot, CAST(coalesce(sh.shared, 0) AS BIGINT) AS shared,
       CAST(c1.n + c2.n - coalesce(sh.shared, 0) AS BIGINT) AS union_pairs,
       coalesce(sh.shared, 0) / (c1.n + c2.n - coalesce(sh.shared, 0)) AS jaccard
FROM prev pr JOIN cnt c1 ON c1.snapshot = pr.snapshot JOIN cnt c2 ON c2.snapshot = pr.previous_snapshot
LEFT JOIN sh ON sh.snapshot = pr.snapshot
WHERE pr.previous_snapshot IS NOT NULL
"""

_RVERTS = """
v AS (SELECT DISTINCT resolution, snapshot, id FROM (
  SELECT resolution, snapshot, src AS id FROM redges UNION ALL SELECT resolution, snapshot, dst FROM redges))"""

ENTITY_CHURN_SQL = f"""
WITH {_EDGES}, {_RES_EDGES}, {_PREV}, {_RVERTS},
cnt AS (SELECT snapshot, count(*) AS n FROM v GROUP BY snapshot),
sh AS (
  SELECT pr.snapshot, count(*) AS k FROM prev pr
  JOIN v a ON a.snapshot = pr.snapshot JOIN v b ON b.snapshot = pr.previous_snapshot AND a.id = b.id
  GROUP BY pr.snapshot
)
SELECT pr.snapshot, pr.previous_snapshot, CAST(coalesce(sh.k, 0) AS BIGINT) AS retained,
       CAST(c1.n - coalesce(sh.k, 0) AS BIGINT) AS arrived, CAST(c2.n - coalesce(sh.k, 0) AS BIGINT) AS departed
FROM prev pr JOIN cnt c1 ON c1.snapshot = pr.snapshot JOIN cnt c2 ON c2.snapshot = pr.previous_snapshot
LEFT JOIN sh ON sh.snapshot = pr.snapshot
WHERE pr.previous_snapshot IS NOT NULL
"""

NEW_ENTITIES_PER_SNAPSHOT_SQL = f"""
WITH {_EDGES}, {_RES_EDGES}, {_RVERTS},
f AS (SELECT resolution, id, min(snapshot) AS first FROM v GROUP BY resolution, id)
SELECT v.snapshot, CAST(count(*) AS BIGINT) AS vertices,
       CAST(count(*) FILTER (WHERE f.first = v.snapshot) AS BIGINT) AS new_vertices,
       CAST(count(*) FILTER (WHERE f.first < v.snapshot) AS BIGINT) AS returning
FROM v JOIN f ON f.resolution = v.resolution AND f.id = v.id GROUP BY v.snapshot
"""

ENTITY_LIFESPAN_SQL = f"""
WITH {_EDGES}, {_RES_EDGES},
e AS (SELECT snapshot, src AS id FROM redges WHERE resolution = 'year'
      UNION ALL SELECT snapshot, dst FROM redges WHERE resolution = 'year')
SELECT id, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot,
       CAST(count(DISTINCT snapshot) AS BIGINT) AS active_snapshots, CAST(count(*) AS BIGINT) AS degree_total
FROM e GROUP BY id
"""

_SCALAR = f"""
{_DEGREES}, {_TRIANGLES},
scalar AS (
  SELECT snapshot, CAST(count(*) AS BIGINT) AS vertices, CAST(sum(out_degree) AS BIGINT) AS edges,
         sum(triangles_count) / nullif(sum(triangles_max_count), 0) AS global_cc, avg(lcc) AS average_cc,
         sum(out_degree) / nullif(CAST(count(*) AS DOUBLE) * (count(*) - 1), 0) AS density
  FROM vm GROUP BY snapshot
)"""

_YEAR_EDGES = _EDGES.replace(
    "WHERE src_id IS NOT NULL",
    "WHERE regexp_extract(source_file, '(^|/)(year|hour)/[^/]*$', 2) = 'year' AND src_id IS NOT NULL",
)

COMPUTE_SNAPSHOT_METRICS_SQL = f"""
WITH {_YEAR_EDGES}, {_SCALAR}
SELECT snapshot, vertices, edges, global_cc, average_cc, density FROM scalar
"""

SNAPSHOT_METRIC_CHANGES_SQL = f"""
WITH {_EDGES}, {_RES_EDGES}, {_SCALAR},
r AS (SELECT DISTINCT resolution, snapshot FROM redges),
s AS (SELECT r.resolution, scalar.* FROM scalar JOIN r USING (snapshot))
SELECT snapshot,
       lag(snapshot) OVER w AS previous_snapshot,
       CAST(vertices - lag(vertices) OVER w AS BIGINT) AS vertices_change,
       CAST(edges - lag(edges) OVER w AS BIGINT) AS edges_change,
       global_cc - lag(global_cc) OVER w AS global_cc_change,
       average_cc - lag(average_cc) OVER w AS average_cc_change,
       density - lag(density) OVER w AS density_change
FROM s WINDOW w AS (PARTITION BY resolution ORDER BY snapshot)
"""

HOURLY_METRIC_ROLLUP_SQL = f"""
WITH {_EDGES}, {_RES_EDGES}, {_SCALAR},
h AS (SELECT scalar.* FROM scalar WHERE snapshot IN (SELECT snapshot FROM redges WHERE resolution = 'hour'))
SELECT CAST(substr(snapshot, 1, 10) AS DATE) AS day, CAST(count(*) AS BIGINT) AS hours,
       CAST(sum(edges) AS BIGINT) AS edges, CAST(max(vertices) AS BIGINT) AS max_vertices,
       avg(density) AS mean_density, avg(global_cc) AS mean_global_cc, avg(average_cc) AS mean_average_cc
FROM h GROUP BY 1
"""

SERVICE_TAG_RESOLUTION_SQL = """
WITH d AS (SELECT DISTINCT entity_id, name, category, tag_source, confidence, tagged_at FROM service_tags),
r AS (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY tagged_at DESC, name, tag_source) AS rn,
             count(*) OVER (PARTITION BY entity_id) AS tag_count FROM d)
SELECT entity_id, name, regexp_replace(lower(trim(category)), '\\s+', '_', 'g') AS category, tag_source, confidence,
       tagged_at, CAST(tag_count AS BIGINT) AS tag_count
FROM r WHERE rn = 1
"""

TOP_DEGREE_ENTITIES_SQL = f"""
WITH {_EDGES}, {_DEGREES},
tags AS ({SERVICE_TAG_RESOLUTION_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY snapshot ORDER BY degree DESC, id) AS INTEGER) AS rank FROM deg)
SELECT r.snapshot, r.rank, r.id, r.degree, r.in_degree, r.out_degree, t.name AS service_name, t.category
FROM r LEFT JOIN tags t ON t.entity_id = r.id WHERE r.rank <= 10
"""

SERVICE_FLOW_MATRIX_SQL = f"""
WITH {_EDGES}, {_RES_EDGES},
tags AS ({SERVICE_TAG_RESOLUTION_SQL})
SELECT e.snapshot, coalesce(a.category, 'other') AS src_category, coalesce(b.category, 'other') AS dst_category,
       CAST(count(*) AS BIGINT) AS edges, CAST(coalesce(sum(e.value_satoshi), 0) AS BIGINT) AS satoshi_total
FROM redges e LEFT JOIN tags a ON a.entity_id = e.src LEFT JOIN tags b ON b.entity_id = e.dst
WHERE e.resolution = 'year' GROUP BY 1, 2, 3
"""

HUB_EXPOSURE_SQL = f"""
WITH {_EDGES}, {_DEGREES},
svc AS (SELECT DISTINCT entity_id FROM service_tags),
top AS (SELECT snapshot, id AS top_id FROM (
  SELECT snapshot, id, row_number() OVER (PARTITION BY snapshot ORDER BY degree DESC, id) AS rn FROM deg) WHERE rn = 1)
SELECT e.snapshot, CAST(count(*) AS BIGINT) AS edges,
       CAST(count(*) FILTER (WHERE e.src IN (SELECT entity_id FROM svc) OR e.dst IN (SELECT entity_id FROM svc)) AS BIGINT) AS service_edges,
       count(*) FILTER (WHERE e.src IN (SELECT entity_id FROM svc) OR e.dst IN (SELECT entity_id FROM svc)) / count(*) AS service_share,
       any_value(t.top_id) AS top_id,
       count(*) FILTER (WHERE e.src = t.top_id OR e.dst = t.top_id) / count(*) AS top_share
FROM edges e JOIN top t ON t.snapshot = e.snapshot GROUP BY e.snapshot
"""

EDGE_VALIDATION_QUARANTINE_SQL = """
SELECT source_file, src_id, dst_id, value_satoshi, value_usd,
       CASE WHEN NOT regexp_matches(source_file, '(^|/)(year|hour)/[^/]*-date-[^/]+-file-id-[0-9]+\\.snappy\\.parquet$')
            THEN 'bad_file_name'
            WHEN src_id IS NULL THEN 'null_src' WHEN dst_id IS NULL THEN 'null_dst' END AS reason
FROM snapshot_edges
WHERE NOT regexp_matches(source_file, '(^|/)(year|hour)/[^/]*-date-[^/]+-file-id-[0-9]+\\.snappy\\.parquet$')
   OR src_id IS NULL OR dst_id IS NULL
"""

EDGE_QUALITY_REPORT_SQL = """
WITH f AS (
  SELECT source_file, count(*) AS rows,
         count(*) FILTER (WHERE src_id IS NULL OR dst_id IS NULL) AS null_endpoint_rows,
         count(*) FILTER (WHERE src_id = dst_id) AS self_loop_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM snapshot_edges s WHERE s.source_file = x.source_file)) AS repeat_rows,
         count(*) FILTER (WHERE value_usd IS NULL) AS null_usd_rows
  FROM snapshot_edges x GROUP BY source_file
),
all_files AS (SELECT source_file FROM f UNION SELECT file_path FROM snapshot_files)
SELECT a.source_file, regexp_extract(a.source_file, '-date-([^/]*?)-file-id-[^/]*$', 1) AS snapshot,
       CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(coalesce(null_endpoint_rows, 0) AS BIGINT) AS null_endpoint_rows,
       CAST(coalesce(self_loop_rows, 0) AS BIGINT) AS self_loop_rows, CAST(coalesce(repeat_rows, 0) AS BIGINT) AS repeat_rows,
       CAST(coalesce(null_usd_rows, 0) AS BIGINT) AS null_usd_rows,
       a.source_file IN (SELECT file_path FROM snapshot_files) AS listed
FROM all_files a LEFT JOIN f USING (source_file)
"""

DISTRIBUTION_REPORT_SQL = METRIC_STATS_SQL

COMPUTE_AND_REPORT_SQL = f"""
SELECT * FROM ({METRIC_STATS_SQL}) s
WHERE snapshot IN (SELECT regexp_extract(source_file, '-date-([^/]*?)-file-id-[^/]*$', 1) FROM snapshot_edges
                   WHERE regexp_extract(source_file, '(^|/)(year|hour)/[^/]*$', 2) = 'year')
"""

# Transfers: one row per (tx_hash, output_index), the earliest arrival.
_DEDUP = """
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_hash, output_index ORDER BY ingested_at) AS rn FROM transfers)
  WHERE rn = 1
)"""

TRANSFER_DEDUP_SQL = f"""
WITH {_DEDUP}
SELECT tx_hash, output_index, ts, src_id, dst_id, value_satoshi, value_usd, op_return, ingested_at FROM dedup
"""

STREAM_ENTITY_DEGREES_SQL = f"""
WITH {_DEDUP},
t AS (SELECT * FROM dedup WHERE src_id IS NOT NULL AND dst_id IS NOT NULL),
e AS (SELECT src_id AS entity_id, 1 AS s, 0 AS r, value_satoshi AS vs, NULL AS vr FROM t
      UNION ALL SELECT dst_id, 0, 1, NULL, value_satoshi FROM t)
SELECT entity_id, CAST(sum(s) AS BIGINT) AS sent, CAST(sum(r) AS BIGINT) AS received,
       CAST(coalesce(sum(vs), 0) AS BIGINT) AS satoshi_sent, CAST(coalesce(sum(vr), 0) AS BIGINT) AS satoshi_received
FROM e GROUP BY entity_id
"""

STREAM_HOURLY_ACTIVITY_SQL = f"""
WITH {_DEDUP}
SELECT date_trunc('hour', ts) AS window_start, CAST(count(*) AS BIGINT) AS transfers,
       CAST(count(DISTINCT src_id) AS BIGINT) AS senders, CAST(count(DISTINCT dst_id) AS BIGINT) AS receivers,
       CAST(sum(value_satoshi) AS BIGINT) AS satoshi_total
FROM dedup WHERE epoch_us(ingested_at) - epoch_us(ts) <= 7200000000 GROUP BY 1
"""

SNAPSHOTS_FROM_TRANSFERS_SQL = f"""
WITH {_DEDUP}
SELECT strftime(ts, '%Y-%m-%d-%H') AS snapshot, src_id, dst_id, CAST(sum(value_satoshi) AS BIGINT) AS value_satoshi,
       sum(value_usd) AS value_usd, CAST(count(*) AS BIGINT) AS transfers
FROM dedup WHERE src_id IS NOT NULL AND dst_id IS NOT NULL GROUP BY 1, 2, 3
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(ingested_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 3600000000) AS BIGINT) AS over_1h,
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 7200000000) AS BIGINT) AS over_2h,
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 604800000000) AS BIGINT) AS over_7d,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_lateness_s
FROM transfers GROUP BY 1
"""

ENTITY_TRANSFER_HISTORY_SQL = f"""
WITH {_DEDUP},
t AS (SELECT * FROM dedup WHERE src_id IS NOT NULL AND dst_id IS NOT NULL),
e AS (SELECT src_id AS entity_id, dst_id AS other, year(ts) AS year, 1 AS s, 0 AS r, value_satoshi AS vo, NULL AS vi FROM t
      UNION ALL SELECT dst_id, src_id, year(ts), 0, 1, NULL, value_satoshi FROM t)
SELECT entity_id, CAST(year AS INTEGER) AS year, CAST(sum(s) AS BIGINT) AS sent, CAST(sum(r) AS BIGINT) AS received,
       CAST(count(DISTINCT other) FILTER (WHERE other <> entity_id) AS BIGINT) AS counterparties,
       CAST(coalesce(sum(vi), 0) AS BIGINT) AS satoshi_in, CAST(coalesce(sum(vo), 0) AS BIGINT) AS satoshi_out
FROM e GROUP BY 1, 2
"""

COIN_PRICE_HOURLY_SQL = """
WITH f AS (
  SELECT date_trunc('hour', ts) AS hour, price_source, avg(price_usd) AS price_usd
  FROM coin_prices WHERE price_usd IS NOT NULL GROUP BY 1, 2
)
SELECT hour, price_usd, price_source FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY CASE price_source WHEN 'feed_a' THEN 1 WHEN 'feed_b' THEN 2 ELSE 3 END,
                                                     price_source) AS rn FROM f)
WHERE rn = 1
"""

_RETURNS = f"""
hp AS ({COIN_PRICE_HOURLY_SQL}),
ret AS (SELECT a.hour, ln(a.price_usd / b.price_usd) AS r FROM hp a JOIN hp b ON b.hour = a.hour - INTERVAL 1 HOUR)"""

PRICE_VOLATILITY_SQL = f"""
WITH {_RETURNS}
SELECT CAST(date_trunc('month', hour) AS DATE) AS month, CAST(count(*) AS BIGINT) AS returns, avg(r) AS mean_return,
       CASE WHEN count(*) >= 2 THEN stddev_samp(r) * sqrt(8766) END AS volatility
FROM ret GROUP BY 1
"""

PRICE_MODEL_FIT_SQL = f"""
WITH {_RETURNS}
SELECT CAST(year(hour) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS returns,
       avg(r) * 8766 + (stddev_samp(r) * sqrt(8766)) * (stddev_samp(r) * sqrt(8766)) / 2 AS mu,
       stddev_samp(r) * sqrt(8766) AS sigma
FROM ret GROUP BY 1 HAVING count(*) >= 2
"""

USD_VALUE_CHECK_SQL = f"""
WITH {_DEDUP}, hp AS ({COIN_PRICE_HOURLY_SQL}),
j AS (SELECT d.*, hp.price_usd AS price, d.value_satoshi / 1e8 * hp.price_usd AS expected_usd
      FROM dedup d LEFT JOIN hp ON hp.hour = date_trunc('hour', d.ts)),
k AS (SELECT *, CASE WHEN value_usd IS NULL AND price IS NOT NULL THEN 'missing_usd'
                     WHEN value_usd IS NOT NULL AND price IS NULL THEN 'no_price'
                     WHEN value_usd IS NOT NULL AND price IS NOT NULL AND abs(value_usd - expected_usd) > 0.05 * expected_usd
                     THEN 'mismatch' END AS reason FROM j)
SELECT tx_hash, output_index, ts, value_satoshi, value_usd, expected_usd, reason FROM k WHERE reason IS NOT NULL
"""

EVENT_WINDOW_METRICS_SQL = f"""
WITH {_DEDUP},
daily AS (SELECT CAST(ts AS DATE) AS day, count(*) AS transfers, count(DISTINCT src_id) AS senders, sum(value_usd) AS usd
          FROM dedup GROUP BY 1),
ev AS (SELECT DISTINCT event_id, event_date FROM market_events),
grid AS (SELECT event_id, CAST(o AS INTEGER) AS day_offset, CAST(event_date + CAST(o AS INTEGER) AS DATE) AS day
         FROM ev, range(-7, 8) r(o))
SELECT g.event_id, g.day_offset, g.day, CAST(coalesce(d.transfers, 0) AS BIGINT) AS transfers,
       CAST(coalesce(d.senders, 0) AS BIGINT) AS senders, coalesce(d.usd, 0.0) AS usd_volume
FROM grid g LEFT JOIN daily d ON d.day = g.day
"""

_NORMALISED = """
norm AS (
  SELECT address AS raw, entity_id, kind, first_seen,
         CASE WHEN lower(substr(regexp_replace(address, '^\\s+|\\s+$', '', 'g'), 1, 3)) = 'bc1'
              THEN lower(regexp_replace(address, '^\\s+|\\s+$', '', 'g'))
              ELSE regexp_replace(address, '^\\s+|\\s+$', '', 'g') END AS a
  FROM addresses
),
checked AS (
  SELECT *, CASE
    WHEN NOT (a LIKE '1%' OR a LIKE '3%' OR a LIKE 'bc1q%' OR a LIKE 'bc1p%') THEN 'bad_prefix'
    WHEN (a LIKE '1%' OR a LIKE '3%') AND NOT (length(a) BETWEEN 26 AND 35) THEN 'bad_length'
    WHEN a LIKE 'bc1q%' AND length(a) NOT IN (42, 62) THEN 'bad_length'
    WHEN a LIKE 'bc1p%' AND length(a) <> 62 THEN 'bad_length'
    WHEN (a LIKE '1%' OR a LIKE '3%') AND NOT regexp_full_match(a, '[123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz]+') THEN 'bad_chars'
    WHEN a LIKE 'bc1%' AND NOT regexp_full_match(substr(a, 4), '[qpzry9x8gf2tvdw0s3jn54khce6mua7l]*') THEN 'bad_chars'
  END AS reason FROM norm
)"""

ADDRESS_VALIDATION_SQL = f"""
WITH {_NORMALISED}
SELECT raw AS address, entity_id, reason FROM checked WHERE reason IS NOT NULL
"""

ADDRESS_ENTITY_MAP_SQL = f"""
WITH {_NORMALISED}
SELECT a AS address,
       CASE WHEN count(DISTINCT entity_id) = 1 THEN min(entity_id) END AS entity_id,
       count(DISTINCT entity_id) > 1 AS conflicting,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind) END AS kind,
       min(first_seen) AS first_seen
FROM checked WHERE reason IS NULL GROUP BY a
"""

ENTITY_ADDRESS_SUMMARY_SQL = f"""
WITH m AS ({ADDRESS_ENTITY_MAP_SQL})
SELECT entity_id, CAST(count(*) AS BIGINT) AS addresses, CAST(count(DISTINCT kind) AS BIGINT) AS kinds,
       min(first_seen) AS first_seen
FROM m WHERE entity_id IS NOT NULL GROUP BY entity_id
"""

METRIC_PRICE_CORRELATION_SQL = f"""
WITH {_EDGES}, {_RES_EDGES}, {_RETURNS},
ends AS (SELECT snapshot, src AS id, 1 AS e FROM redges WHERE resolution = 'hour'
         UNION ALL SELECT snapshot, dst, 0 FROM redges WHERE resolution = 'hour'),
m AS (SELECT snapshot, CAST(sum(e) AS DOUBLE) AS edges, CAST(count(DISTINCT id) AS DOUBLE) AS vertices FROM ends GROUP BY 1),
md AS (SELECT *, edges / nullif(vertices * (vertices - 1), 0) AS density,
              strptime(snapshot, '%Y-%m-%d-%H') AS hour FROM m),
l AS (SELECT 'edges' AS metric, edges AS v, r FROM md JOIN ret USING (hour)
      UNION ALL SELECT 'vertices', vertices, r FROM md JOIN ret USING (hour)
      UNION ALL SELECT 'density', density, r FROM md JOIN ret USING (hour)),
names AS (SELECT * FROM (VALUES ('edges'), ('vertices'), ('density')) t(metric)),
agg AS (SELECT metric, count(*) AS hours, covar_pop(v, r) AS c, stddev_pop(v) AS sv, stddev_pop(r) AS sr
        FROM l WHERE v IS NOT NULL GROUP BY metric)
SELECT n.metric, CAST(coalesce(hours, 0) AS BIGINT) AS hours,
       CASE WHEN hours >= 2 AND sv <> 0 AND sr <> 0 THEN c / (sv * sr) END AS pearson
FROM names n LEFT JOIN agg USING (metric)
"""

SNAPSHOT_METRICS_SQL = f"""
WITH {_EDGES}, {_SCALAR}
SELECT snapshot, vertices, edges, global_cc, average_cc, density FROM scalar
"""

# One edge per ordered pair and year, from the deduplicated transfers.
LIVE_SNAPSHOT_METRICS_SQL = f"""
WITH {_DEDUP},
edges AS (
  SELECT DISTINCT strftime(ts, '%Y') AS snapshot, src_id AS src, dst_id AS dst
  FROM dedup WHERE src_id IS NOT NULL AND dst_id IS NOT NULL
), {_SCALAR}
SELECT snapshot, vertices, edges, global_cc, average_cc, density FROM scalar
"""

DEGREE_TAIL_FIT_SQL = f"""
WITH {_EDGES}, {_DEGREES},
hist AS (SELECT snapshot, degree AS d, count(*) AS c, max(max(degree)) OVER (PARTITION BY snapshot) AS top
         FROM deg GROUP BY snapshot, degree),
cand AS (SELECT a.snapshot, a.d AS xmin, sum(b.c) AS n, 1 + sum(b.c) / sum(b.c * ln(b.d / (a.d - 0.5))) AS alpha
         FROM hist a JOIN hist b ON a.snapshot = b.snapshot AND b.d >= a.d
         WHERE a.d < a.top GROUP BY a.snapshot, a.d HAVING sum(b.c) >= 50),
dist AS (SELECT c.snapshot, c.xmin, c.n, c.alpha,
                abs(sum(h.c) OVER (PARTITION BY c.snapshot, c.xmin ORDER BY h.d) / c.n
                    - (1 - pow((h.d + 0.5) / (c.xmin - 0.5), 1 - c.alpha))) AS gap
         FROM cand c JOIN hist h ON h.snapshot = c.snapshot AND h.d >= c.xmin),
fit AS (SELECT snapshot, xmin, n, alpha, max(gap) AS ks FROM dist GROUP BY ALL)
SELECT snapshot, xmin, CAST(n AS BIGINT) AS tail_vertices, alpha, ks FROM fit
QUALIFY row_number() OVER (PARTITION BY snapshot ORDER BY round(ks, 9), xmin) = 1
"""

PRICE_MODEL_COMPARISON_SQL = f"""
WITH hp AS (SELECT * FROM ({COIN_PRICE_HOURLY_SQL}) WHERE price_usd > 0),
ret AS (SELECT a.hour, ln(a.price_usd / b.price_usd) AS r FROM hp a JOIN hp b ON b.hour = a.hour - INTERVAL 1 HOUR),
ok AS (SELECT * FROM ret WHERE abs(r) <= 1),
s AS (SELECT CAST(year(y.hour) AS INTEGER) AS year, count(*) AS n, avg(y.r) AS mean, var_pop(y.r) AS v,
             regr_slope(y.r, x.r) AS slope, regr_intercept(y.r, x.r) AS cut, regr_r2(y.r, x.r) AS r2
      FROM ok y JOIN ok x ON x.hour = y.hour - INTERVAL 1 HOUR
      GROUP BY 1 HAVING count(*) >= 10 AND var_pop(y.r) > 0 AND var_pop(x.r) > 0),
m AS (SELECT year, 'black_scholes' AS model, n, mean AS drift, 0.0::DOUBLE AS memory, v AS noise2, 2 AS k FROM s
      UNION ALL SELECT year, 'langevin', n, cut, slope, v * (1 - r2), 3 FROM s),
f AS (SELECT *, 2 * k + n * (ln(2 * pi() * noise2) + 1) AS aic FROM m)
SELECT year, model, CAST(n AS BIGINT) AS hours, drift, memory, sqrt(noise2) AS noise, aic,
       row_number() OVER (PARTITION BY year ORDER BY aic, model) = 1 AS preferred
FROM f
"""

# Compares every event day with every other day, pair by pair.
EVENT_SIGNAL_STRENGTH_SQL = f"""
WITH {_DEDUP},
edges AS (
  SELECT strftime(ts, '%Y-%m-%d') AS snapshot, src_id AS src, dst_id AS dst
  FROM dedup WHERE src_id IS NOT NULL AND dst_id IS NOT NULL
), {_SCALAR},
long AS (
  SELECT CAST(snapshot AS DATE) AS day, unnest(['vertices', 'edges', 'global_cc', 'average_cc', 'density']) AS metric,
         unnest([CAST(vertices AS DOUBLE), CAST(edges AS DOUBLE), global_cc, average_cc, density]) AS value
  FROM scalar
),
sig AS (
  SELECT x.day, x.metric, round(any_value(x.value) - avg(y.value), 9) AS signal
  FROM long x JOIN long y ON x.metric = y.metric AND y.day BETWEEN x.day - 28 AND x.day - 1
  WHERE x.day BETWEEN DATE '2011-01-01' AND DATE '2021-12-31'
  GROUP BY x.day, x.metric HAVING any_value(x.value) IS NOT NULL AND avg(y.value) IS NOT NULL
),
ev AS (SELECT regexp_replace(lower(trim(kind)), '\\s+', '_', 'g') AS kind, event_date AS a, coalesce(end_date, event_date) AS b
       FROM market_events),
hit AS (SELECT DISTINCT ev.kind, s.metric, s.day, s.signal FROM sig s JOIN ev ON s.day BETWEEN ev.a AND ev.b),
calm AS (SELECT * FROM sig s WHERE NOT EXISTS (SELECT 1 FROM ev WHERE s.day BETWEEN ev.a AND ev.b)),
pairs AS (SELECT h.kind, h.metric, avg(CASE WHEN h.signal > c.signal THEN 1.0 WHEN h.signal = c.signal THEN 0.5 ELSE 0.0 END) AS auc
          FROM hit h JOIN calm c ON h.metric = c.metric GROUP BY ALL),
grid AS (SELECT DISTINCT kind, unnest(['vertices', 'edges', 'global_cc', 'average_cc', 'density']) AS metric FROM ev)
SELECT kind, metric,
       (SELECT count(*) FROM hit h WHERE h.kind = g.kind AND h.metric = g.metric) AS event_days,
       (SELECT count(*) FROM calm c WHERE c.metric = g.metric) AS other_days, auc
FROM grid g LEFT JOIN pairs USING (kind, metric)
"""

GRAPH_LEARNING_DATASET_SQL = f"""
WITH {_EDGES},
ends AS (SELECT snapshot, src AS id FROM edges UNION SELECT snapshot, dst FROM edges),
num AS (SELECT snapshot, id, row_number() OVER (PARTITION BY snapshot ORDER BY id) - 1 AS node FROM ends)
SELECT e.snapshot, a.node AS src_node, b.node AS dst_node, count(*) AS edges,
       CAST(coalesce(sum(value_satoshi), 0) AS BIGINT) AS satoshi_total
FROM edges e JOIN num a ON a.snapshot = e.snapshot AND a.id = e.src JOIN num b ON b.snapshot = e.snapshot AND b.id = e.dst
GROUP BY ALL
"""

GRAPH_FROM_TABLE_SQL = f"""
WITH {_DEDUP},
edges AS (SELECT 'all' AS snapshot, src_id AS src, dst_id AS dst FROM dedup WHERE src_id IS NOT NULL AND dst_id IS NOT NULL),
{_DEGREES}, {_TRIANGLES}
SELECT id, in_degree, out_degree, degree, triangles_count, triangles_max_count, lcc FROM vm
"""

EVENT_PRICE_RESPONSE_SQL = f"""
WITH p AS (SELECT CAST(hour AS DATE) AS day, median(price_usd) AS price FROM ({COIN_PRICE_HOURLY_SQL})
           WHERE price_usd > 0 GROUP BY 1),
mv AS (SELECT b.day + 1 AS day, round(ln(l.price / b.price), 9) AS move FROM p b JOIN p l ON l.day = b.day + 8),
ev AS (SELECT DISTINCT event_id, regexp_replace(lower(trim(kind)), '\\s+', '_', 'g') AS kind, event_date FROM market_events),
em AS (SELECT ev.*, mv.move FROM ev LEFT JOIN mv ON mv.day = ev.event_date)
SELECT event_id, kind, em.move, count(o.move) AS ordinary_days,
       avg(CASE WHEN abs(o.move) >= abs(em.move) THEN 1.0 WHEN abs(o.move) < abs(em.move) THEN 0.0 END) AS unusual
FROM em LEFT JOIN mv o ON o.day BETWEEN em.event_date - 365 AND em.event_date - 9
GROUP BY event_id, kind, em.move
"""

SERVICE_TAG_HISTORY_SQL = """
SELECT entity_id, name, category, tag_source, confidence, tagged_at, count(*) AS deliveries FROM service_tags GROUP BY ALL
"""
