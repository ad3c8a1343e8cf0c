"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is an independent statement of a job's result over the tables
registered as views under their own names (api_requests, service_methods,
zones, metric_points).  The test suite runs them in DuckDB and compares
with the Spark jobs.  DuckDB forms used: ``round_even(x, 0)`` for Spark's
``rint``, ``quantile_cont`` for ``percentile``, ``count(*) FILTER`` for
``count_if``; times are compared as UTC literals.
"""

# Distinct requests of zone 'retail-api' (shared prefix of the band reports).
_ZONE_EPS = """
zone_eps AS (
  SELECT m.endpoint_id, m.api_name
  FROM service_methods m JOIN zones z ON m.zone_id = z.zone_id
  WHERE z.zone_name = 'retail-api'
)"""

_USABLE = "CASE WHEN latency_us >= 0 AND NOT isnan(latency_us) AND NOT isinf(latency_us) THEN latency_us END"


def _band(col: str) -> str:
    return (f"CASE WHEN {col} < 1000 THEN 'green' WHEN {col} > 1000 AND {col} < 2000 THEN 'yellow' "
            f"WHEN {col} > 2000 THEN 'red' END")


def _ms(col: str) -> str:
    return f"round_even({col} / 1000 * 100, 0) / 100"


AVERAGE_BAND_REPORT_SQL = f"""
WITH {_ZONE_EPS},
req AS (
  SELECT DISTINCT request_id, endpoint_id, ts, latency_us FROM api_requests
  WHERE ts >= TIMESTAMP '2024-09-09 17:00:00' AND ts < TIMESTAMP '2024-09-10 17:00:00'
),
pts AS (
  SELECT r.endpoint_id, date_trunc('minute', r.ts) AS b, avg({_USABLE}) AS avg_us
  FROM req r JOIN zone_eps e USING (endpoint_id) GROUP BY 1, 2
),
banded AS (
  SELECT e.api_name, {_band(_ms('avg_us'))} AS band
  FROM pts JOIN zone_eps e USING (endpoint_id) WHERE avg_us IS NOT NULL
)
SELECT api_name,
       count(*) FILTER (WHERE band = 'green') AS green,
       count(*) FILTER (WHERE band = 'yellow') AS yellow,
       count(*) FILTER (WHERE band = 'red') AS red
FROM banded WHERE api_name IS NOT NULL AND band IS NOT NULL
GROUP BY api_name ORDER BY api_name
"""

PERCENTILE_BAND_REPORT_SQL = f"""
WITH {_ZONE_EPS},
req AS (
  SELECT DISTINCT request_id, endpoint_id, ts, latency_us FROM api_requests
  WHERE ts >= TIMESTAMP '2024-09-09 17:00:00' AND ts < TIMESTAMP '2024-09-10 17:00:00'
),
pts AS (
  SELECT r.endpoint_id, date_trunc('minute', r.ts) AS b,
         quantile_cont({_USABLE}, 0.5) AS p50, quantile_cont({_USABLE}, 0.75) AS p75,
         quantile_cont({_USABLE}, 0.95) AS p95
  FROM req r JOIN zone_eps e USING (endpoint_id) GROUP BY 1, 2
),
banded AS (
  SELECT e.api_name, {_band(_ms('p50'))} AS b50, {_band(_ms('p75'))} AS b75, {_band(_ms('p95'))} AS b95
  FROM pts JOIN zone_eps e USING (endpoint_id)
  WHERE e.api_name IS NOT NULL
)
SELECT api_name,
  CASE WHEN count(b50) > 0 THEN count(*) FILTER (WHERE b50 = 'green') END AS green_50,
  CASE WHEN count(b50) > 0 THEN count(*) FILTER (WHERE b50 = 'yellow') END AS yellow_50,
  CASE WHEN count(b50) > 0 THEN count(*) FILTER (WHERE b50 = 'red') END AS red_50,
  CASE WHEN count(b75) > 0 THEN count(*) FILTER (WHERE b75 = 'green') END AS green_75,
  CASE WHEN count(b75) > 0 THEN count(*) FILTER (WHERE b75 = 'yellow') END AS yellow_75,
  CASE WHEN count(b75) > 0 THEN count(*) FILTER (WHERE b75 = 'red') END AS red_75,
  CASE WHEN count(b95) > 0 THEN count(*) FILTER (WHERE b95 = 'green') END AS green_95,
  CASE WHEN count(b95) > 0 THEN count(*) FILTER (WHERE b95 = 'yellow') END AS yellow_95,
  CASE WHEN count(b95) > 0 THEN count(*) FILTER (WHERE b95 = 'red') END AS red_95
FROM banded
GROUP BY api_name
HAVING count(b50) + count(b75) + count(b95) > 0
ORDER BY api_name
"""

DAILY_SCORECARD_SQL = f"""
WITH {_ZONE_EPS},
req AS (
  SELECT DISTINCT request_id, endpoint_id, ts, latency_us, is_server_error FROM api_requests
  WHERE ts >= TIMESTAMP '2024-09-09 17:00:00' AND ts < TIMESTAMP '2024-09-25 17:00:00'
),
ed AS (
  SELECT r.endpoint_id, CAST(r.ts + INTERVAL 7 HOUR AS DATE) AS day,
         count(*) AS requests,
         100.0 * count(*) FILTER (WHERE is_server_error) / count(*) AS rate,
         {_ms(f'quantile_cont({_USABLE}, 0.5)')} AS p50,
         {_ms(f'quantile_cont({_USABLE}, 0.7)')} AS p70,
         {_ms(f'quantile_cont({_USABLE}, 0.9)')} AS p90
  FROM req r JOIN zone_eps e USING (endpoint_id) GROUP BY 1, 2
),
g AS (
  SELECT day, e.api_name, avg(p50) AS p50, avg(p70) AS p70, avg(p90) AS p90,
         round_even(avg(rate) * 100, 0) / 100 AS rate, CAST(sum(requests) AS BIGINT) AS total_requests
  FROM ed JOIN zone_eps e USING (endpoint_id)
  WHERE e.api_name IS NOT NULL
  GROUP BY 1, 2
  HAVING count(p50) + count(p70) + count(p90) > 0
)
SELECT day, api_name, p50, p70, p90,
       CASE WHEN rate = round_even(rate, 0) THEN printf('%.0f %%', rate)
            WHEN rate IS NOT NULL THEN printf('%.2f %%', rate) END AS error_rate,
       total_requests
FROM g ORDER BY day, api_name
"""

_DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM api_requests)"
_LOCAL_DAY_TS = "CAST(ts + INTERVAL 7 HOUR AS DATE)"
_LOCAL_DAY_TIME = "CAST(CAST(time AS TIMESTAMP) + INTERVAL 7 HOUR AS DATE)"


def _rollup(bucket: str, fracs: tuple[int, ...], with_avg: bool) -> str:
    pcts = ", ".join(f"quantile_cont({_USABLE}, {p / 100}) AS p{p}_us" for p in fracs)
    avg = f"avg({_USABLE}) AS avg_us, " if with_avg else ""
    return f"""
SELECT r.endpoint_id, {bucket}, m.api_name,
       count(*) AS requests, count(*) FILTER (WHERE is_server_error) AS errors,
       100.0 * count(*) FILTER (WHERE is_server_error) / count(*) AS error_rate,
       count({_USABLE}) AS latency_count, {avg}{pcts}
FROM {_DISTINCT_REQUESTS} r LEFT JOIN service_methods m USING (endpoint_id)
GROUP BY ALL
"""


MINUTE_ROLLUP_SQL = _rollup("date_trunc('minute', ts) AS bucket_ts", (50, 75, 95), True)
DAILY_ROLLUP_SQL = _rollup(f"{_LOCAL_DAY_TS} AS day", (50, 70, 90), False)

DEDUPE_REQUESTS_SQL = f"SELECT * FROM {_DISTINCT_REQUESTS}"

ENRICH_REQUESTS_SQL = f"""
SELECT r.request_id, r.ts, r.endpoint_id, r.latency_us, r.is_server_error, m.api_name, z.zone_name,
       r.ts + INTERVAL 7 HOUR AS local_ts, {_LOCAL_DAY_TS} AS day
FROM {_DISTINCT_REQUESTS} r
LEFT JOIN service_methods m USING (endpoint_id)
LEFT JOIN zones z ON m.zone_id = z.zone_id
"""

LIMIT_SERIES_SQL = f"""
WITH {_ZONE_EPS},
s AS (
  SELECT DISTINCT r.endpoint_id FROM api_requests r JOIN zone_eps USING (endpoint_id)
  WHERE ts >= TIMESTAMP '2024-09-09 17:00:00' AND ts < TIMESTAMP '2024-09-10 17:00:00'
    AND {_USABLE} IS NOT NULL
),
ranked AS (
  SELECT s.endpoint_id, e.api_name,
         CAST(row_number() OVER (ORDER BY e.api_name ASC NULLS LAST, s.endpoint_id) AS INTEGER) AS series_rank
  FROM s JOIN zone_eps e USING (endpoint_id)
)
SELECT * FROM ranked WHERE series_rank <= 700 ORDER BY series_rank
"""

ORPHAN_ENDPOINT_REQUESTS_SQL = f"""
SELECT endpoint_id, {_LOCAL_DAY_TS} AS day, count(*) AS requests, min(ts) AS first_ts, max(ts) AS last_ts
FROM {_DISTINCT_REQUESTS} r
WHERE NOT EXISTS (SELECT 1 FROM service_methods m WHERE m.endpoint_id = r.endpoint_id)
GROUP BY 1, 2
"""

LATE_REQUESTS_SQL = f"""
SELECT {_LOCAL_DAY_TS} AS day, count(*) AS requests,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(ts) > 3600000000) AS late,
       max((epoch_us(received_ts) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM {_DISTINCT_REQUESTS} GROUP BY 1
"""

UNNAMED_ENDPOINTS_SQL = f"""
SELECT r.endpoint_id, m.zone_id, count(*) AS requests, count(DISTINCT {_LOCAL_DAY_TS}) AS days
FROM {_DISTINCT_REQUESTS} r JOIN service_methods m USING (endpoint_id)
WHERE m.api_name IS NULL GROUP BY 1, 2
"""

SHARED_API_NAMES_SQL = """
SELECT api_name, count(DISTINCT endpoint_id) AS endpoints, count(DISTINCT zone_id) AS zones,
       list_sort(list(DISTINCT endpoint_id)) AS endpoint_ids
FROM service_methods WHERE api_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT endpoint_id) >= 2
"""

BUSIEST_ENDPOINTS_SQL = f"""
WITH c AS (
  SELECT {_LOCAL_DAY_TS} AS day, endpoint_id, count(*) AS requests FROM {_DISTINCT_REQUESTS} GROUP BY 1, 2
), r AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, endpoint_id) AS INTEGER) AS rank,
         endpoint_id, requests, requests / sum(requests) OVER (PARTITION BY day) AS share
  FROM c
)
SELECT day, rank, r.endpoint_id, m.api_name, requests, share
FROM r LEFT JOIN service_methods m USING (endpoint_id) WHERE rank <= 5
"""

RECONCILE_REQUEST_COUNTS_SQL = f"""
WITH l AS (
  SELECT endpoint_id, {_LOCAL_DAY_TS} AS day, count(*) AS logged FROM {_DISTINCT_REQUESTS} GROUP BY 1, 2
), e AS (
  SELECT endpoint_id, {_LOCAL_DAY_TIME} AS day,
         sum(CASE WHEN NOT isnan(value) THEN value END) AS exported
  FROM (SELECT DISTINCT * FROM metric_points
        WHERE metric_id = 'service.method.request_count:sum' AND resolution = '1d')
  GROUP BY 1, 2
)
SELECT endpoint_id, day, logged, exported, exported - logged AS difference
FROM l FULL OUTER JOIN e USING (endpoint_id, day)
"""

ZONE_AVERAGE_BAND_REPORT_SQL = f"""
WITH eps AS (
  SELECT m.endpoint_id, m.api_name, z.zone_name FROM service_methods m JOIN zones z ON m.zone_id = z.zone_id
),
pts AS (
  SELECT endpoint_id, date_trunc('minute', ts) AS b, avg({_USABLE}) AS avg_us
  FROM {_DISTINCT_REQUESTS} r
  WHERE ts >= TIMESTAMP '2024-09-09 17:00:00' AND ts < TIMESTAMP '2024-09-10 17:00:00'
  GROUP BY 1, 2
),
banded AS (
  SELECT e.zone_name, e.api_name, {_band(_ms('avg_us'))} AS band
  FROM pts JOIN eps e USING (endpoint_id) WHERE avg_us IS NOT NULL
)
SELECT zone_name, api_name,
       count(*) FILTER (WHERE band = 'green') AS green,
       count(*) FILTER (WHERE band = 'yellow') AS yellow,
       count(*) FILTER (WHERE band = 'red') AS red
FROM banded WHERE api_name IS NOT NULL AND band IS NOT NULL
GROUP BY 1, 2
"""

DAILY_BAND_COUNTS_SQL = f"""
WITH {_ZONE_EPS},
pts AS (
  SELECT endpoint_id, date_trunc('minute', ts) AS b, avg({_USABLE}) AS avg_us
  FROM {_DISTINCT_REQUESTS} r JOIN zone_eps USING (endpoint_id)
  WHERE ts >= TIMESTAMP '2024-09-09 17:00:00' AND ts < TIMESTAMP '2024-09-25 17:00:00'
  GROUP BY 1, 2
),
banded AS (
  SELECT CAST(b + INTERVAL 7 HOUR AS DATE) AS day, e.api_name, {_band(_ms('avg_us'))} AS band
  FROM pts JOIN zone_eps e USING (endpoint_id) WHERE avg_us IS NOT NULL
)
SELECT day, api_name,
       count(*) FILTER (WHERE band = 'green') AS green,
       count(*) FILTER (WHERE band = 'yellow') AS yellow,
       count(*) FILTER (WHERE band = 'red') AS red
FROM banded WHERE api_name IS NOT NULL AND band IS NOT NULL
GROUP BY 1, 2
"""

SLOWEST_APIS_SQL = f"""
WITH c AS ({AVERAGE_BAND_REPORT_SQL.replace('ORDER BY api_name', '')}),
s AS (
  SELECT api_name, green + yellow + red AS banded, red, red / (green + yellow + red) AS red_share FROM c
)
SELECT CAST(row_number() OVER (ORDER BY red_share DESC, red DESC, api_name) AS INTEGER) AS rank,
       api_name, banded, red, red_share
FROM s ORDER BY rank LIMIT 10
"""

POOLED_DAILY_ERROR_RATE_SQL = f"""
WITH {_ZONE_EPS}
SELECT {_LOCAL_DAY_TS} AS day, e.api_name, count(*) AS requests,
       count(*) FILTER (WHERE is_server_error) AS errors,
       100.0 * count(*) FILTER (WHERE is_server_error) / count(*) AS error_rate
FROM {_DISTINCT_REQUESTS} r JOIN zone_eps e USING (endpoint_id)
WHERE ts >= TIMESTAMP '2024-09-09 17:00:00' AND ts < TIMESTAMP '2024-09-25 17:00:00'
  AND e.api_name IS NOT NULL
GROUP BY 1, 2
"""

POOLED_DAILY_PERCENTILES_SQL = f"""
WITH {_ZONE_EPS}
SELECT {_LOCAL_DAY_TS} AS day, e.api_name,
       {_ms(f'quantile_cont({_USABLE}, 0.5)')} AS p50,
       {_ms(f'quantile_cont({_USABLE}, 0.7)')} AS p70,
       {_ms(f'quantile_cont({_USABLE}, 0.9)')} AS p90,
       count({_USABLE}) AS samples
FROM {_DISTINCT_REQUESTS} r JOIN zone_eps e USING (endpoint_id)
WHERE ts >= TIMESTAMP '2024-09-09 17:00:00' AND ts < TIMESTAMP '2024-09-25 17:00:00'
  AND e.api_name IS NOT NULL
GROUP BY 1, 2 HAVING count({_USABLE}) > 0
"""

_MS_NAN = "CASE WHEN NOT isnan(value) THEN round_even(value / 1000 * 100, 0) / 100 END"

BANDED_MINUTE_POINTS_SQL = f"""
WITH p AS (
  SELECT DISTINCT * FROM metric_points WHERE metric_id = 'service.method.latency:avg' AND resolution = '1m'
), b AS (
  SELECT endpoint_id, api_name, CAST(time AS TIMESTAMP) AS bucket_ts, {_MS_NAN} AS value_ms FROM p
)
SELECT endpoint_id, api_name, bucket_ts, value_ms, {_band('value_ms')} AS band
FROM b WHERE api_name IS NOT NULL AND {_band('value_ms')} IS NOT NULL
"""

AVERAGE_BAND_REPORT_POINTS_SQL = f"""
WITH {_ZONE_EPS},
p AS (
  SELECT DISTINCT * FROM metric_points WHERE metric_id = 'service.method.latency:avg' AND resolution = '1m'
), b AS (
  SELECT api_name, {_band(_MS_NAN)} AS band FROM p
  WHERE CAST(time AS TIMESTAMP) >= TIMESTAMP '2024-09-09 17:00:00'
    AND CAST(time AS TIMESTAMP) < TIMESTAMP '2024-09-10 17:00:00'
    AND endpoint_id IN (SELECT endpoint_id FROM zone_eps)
)
SELECT api_name,
       count(*) FILTER (WHERE band = 'green') AS green,
       count(*) FILTER (WHERE band = 'yellow') AS yellow,
       count(*) FILTER (WHERE band = 'red') AS red
FROM b WHERE api_name IS NOT NULL AND band IS NOT NULL GROUP BY 1 ORDER BY 1
"""

DUPLICATE_METRIC_POINTS_SQL = """
SELECT metric_id, resolution, endpoint_id, time, count(*) AS copies,
       CAST(count(DISTINCT CASE WHEN NOT isnan(value) THEN value END)
            + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END)
            + max(CASE WHEN isnan(value) THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       count(DISTINCT CASE WHEN NOT isnan(value) THEN value END)
            + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END)
            + max(CASE WHEN isnan(value) THEN 1 ELSE 0 END) > 1 AS conflicting
FROM metric_points GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

SERIES_COMPLETENESS_SQL = f"""
WITH m AS (
  SELECT endpoint_id, time, max(CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN 1 ELSE 0 END) AS has
  FROM metric_points WHERE metric_id = 'service.method.latency:avg' AND resolution = '1m'
  GROUP BY 1, 2
)
SELECT endpoint_id, {_LOCAL_DAY_TIME} AS day, count(*) AS minutes, CAST(sum(has) AS BIGINT) AS with_value,
       count(*) / 1440.0 AS coverage
FROM m GROUP BY 1, 2
"""

PERCENTILE_ORDER_VIOLATIONS_SQL = """
WITH v AS (
  SELECT endpoint_id, time, metric_id, min(value) AS lo, max(value) AS hi
  FROM (SELECT DISTINCT * FROM metric_points WHERE resolution = '1m'
          AND metric_id IN ('service.method.latency:percentile(50)', 'service.method.latency:percentile(75)',
                            'service.method.latency:percentile(95)')
          AND value IS NOT NULL AND NOT isnan(value))
  GROUP BY 1, 2, 3
), w AS (
  SELECT endpoint_id, time,
    max(CASE WHEN metric_id LIKE '%(50)' AND lo = hi THEN lo END) AS p50,
    max(CASE WHEN metric_id LIKE '%(75)' AND lo = hi THEN lo END) AS p75,
    max(CASE WHEN metric_id LIKE '%(95)' AND lo = hi THEN lo END) AS p95,
    count(*) FILTER (WHERE lo = hi) AS ok
  FROM v GROUP BY 1, 2
)
SELECT endpoint_id, time, p50, p75, p95 FROM w
WHERE ok = 3 AND (p50 > p75 OR p75 > p95)
"""

VALIDATE_REQUESTS_SQL = """
WITH n AS (
  SELECT r.*, row_number() OVER (PARTITION BY request_id) AS copy_no,
         EXISTS (SELECT 1 FROM service_methods m WHERE m.endpoint_id = r.endpoint_id) AS known
  FROM api_requests r
)
SELECT request_id,
  CASE WHEN copy_no > 1 THEN 'duplicate'
       WHEN NOT known THEN 'unknown_endpoint'
       WHEN latency_us IS NULL OR isnan(latency_us) THEN 'missing_latency'
       WHEN latency_us < 0 THEN 'negative_latency'
       WHEN is_server_error IS NULL THEN 'missing_error_flag' END AS reason
FROM n
WHERE copy_no > 1 OR NOT known OR latency_us IS NULL OR isnan(latency_us) OR latency_us < 0
   OR is_server_error IS NULL
"""

DAILY_SCORECARD_POINTS_SQL = f"""
WITH {_ZONE_EPS},
p AS (
  SELECT DISTINCT * FROM metric_points
  WHERE resolution = '1d' AND endpoint_id IN (SELECT endpoint_id FROM zone_eps)
    AND CAST(time AS TIMESTAMP) >= TIMESTAMP '2024-09-09 17:00:00'
    AND CAST(time AS TIMESTAMP) < TIMESTAMP '2024-09-25 17:00:00'
    AND api_name IS NOT NULL
), g AS (
  SELECT {_LOCAL_DAY_TIME} AS day, api_name,
    avg(CASE WHEN metric_id = 'service.method.latency:percentile(50)' THEN {_MS_NAN} END) AS p50,
    avg(CASE WHEN metric_id = 'service.method.latency:percentile(70)' THEN {_MS_NAN} END) AS p70,
    avg(CASE WHEN metric_id = 'service.method.latency:percentile(90)' THEN {_MS_NAN} END) AS p90,
    count(*) FILTER (WHERE metric_id LIKE 'service.method.latency:percentile(%') AS pct_rows,
    count(*) FILTER (WHERE metric_id = 'service.method.request_count:sum') AS count_rows,
    sum(CASE WHEN metric_id = 'service.method.request_count:sum' AND NOT isnan(value) THEN value END) AS total,
    round_even(avg(CASE WHEN metric_id = 'service.method.server_error_rate:sum' AND NOT isnan(value)
                        THEN value END) * 100, 0) / 100 AS rate
  FROM p GROUP BY 1, 2
)
SELECT day, api_name, p50, p70, p90,
       CASE WHEN rate = round_even(rate, 0) THEN printf('%.0f %%', rate)
            WHEN rate IS NOT NULL THEN printf('%.2f %%', rate) END AS error_rate,
       CASE WHEN count_rows > 0 THEN CAST(coalesce(total, 0) AS BIGINT) END AS total_requests
FROM g WHERE pct_rows > 0 ORDER BY day, api_name
"""

PERCENTILE_BAND_REPORT_POINTS_SQL = f"""
WITH {_ZONE_EPS},
p AS (
  SELECT DISTINCT * FROM metric_points
  WHERE resolution = '1m' AND endpoint_id IN (SELECT endpoint_id FROM zone_eps)
    AND metric_id IN ('service.method.latency:percentile(50)', 'service.method.latency:percentile(75)',
                      'service.method.latency:percentile(95)')
    AND CAST(time AS TIMESTAMP) >= TIMESTAMP '2024-09-09 17:00:00'
    AND CAST(time AS TIMESTAMP) < TIMESTAMP '2024-09-10 17:00:00'
), b AS (
  SELECT api_name, right(metric_id, 3) AS m, {_band(_MS_NAN)} AS band FROM p WHERE api_name IS NOT NULL
)
SELECT api_name,
  CASE WHEN count(*) FILTER (WHERE m = '50)' AND band IS NOT NULL) > 0 THEN count(*) FILTER (WHERE m = '50)' AND band = 'green') END AS green_50,
  CASE WHEN count(*) FILTER (WHERE m = '50)' AND band IS NOT NULL) > 0 THEN count(*) FILTER (WHERE m = '50)' AND band = 'yellow') END AS yellow_50,
  CASE WHEN count(*) FILTER (WHERE m = '50)' AND band IS NOT NULL) > 0 THEN count(*) FILTER (WHERE m = '50)' AND band = 'red') END AS red_50,
  CASE WHEN count(*) FILTER (WHERE m = '75)' AND band IS NOT NULL) > 0 THEN count(*) FILTER (WHERE m = '75)' AND band = 'green') END AS green_75,
  CASE WHEN count(*) FILTER (WHERE m = '75)' AND band IS NOT NULL) > 0 THEN count(*) FILTER (WHERE m = '75)' AND band = 'yellow') END AS yellow_75,
  CASE WHEN count(*) FILTER (WHERE m = '75)' AND band IS NOT NULL) > 0 THEN count(*) FILTER (WHERE m = '75)' AND band = 'red') END AS red_75,
  CASE WHEN count(*) FILTER (WHERE m = '95)' AND band IS NOT NULL) > 0 THEN count(*) FILTER (WHERE m = '95)' AND band = 'green') END AS green_95,
  CASE WHEN count(*) FILTER (WHERE m = '95)' AND band IS NOT NULL) > 0 THEN count(*) FILTER (WHERE m = '95)' AND band = 'yellow') END AS yellow_95,
  CASE WHEN count(*) FILTER (WHERE m = '95)' AND band IS NOT NULL) > 0 THEN count(*) FILTER (WHERE m = '95)' AND band = 'red') END AS red_95
FROM b GROUP BY api_name HAVING count(band) > 0 ORDER BY api_name
"""

_MINUTE_POINTS = f"""(
  SELECT endpoint_id, date_trunc('minute', ts) AS b, avg({_USABLE}) AS avg_us, count({_USABLE}) AS n
  FROM {_DISTINCT_REQUESTS} GROUP BY 1, 2 HAVING count({_USABLE}) > 0
)"""

SLOW_INCIDENTS_SQL = f"""
WITH p AS (
  SELECT endpoint_id, b, n, {_ms('avg_us')} AS ms, {_ms('avg_us')} > 2000 AS red,
         row_number() OVER (PARTITION BY endpoint_id ORDER BY b) AS i,
         lead(b) OVER (PARTITION BY endpoint_id ORDER BY b) AS following
  FROM {_MINUTE_POINTS}
), r AS (
  SELECT *, i - row_number() OVER (PARTITION BY endpoint_id ORDER BY b) AS run FROM p WHERE red
)
SELECT r.endpoint_id, min(b) AS started, max(b) AS last_red, max_by(struct_pack(f := following), b).f AS ended,
       any_value(m.api_name) AS api_name, count(*) AS red_minutes, CAST(sum(n) AS BIGINT) AS requests, max(ms) AS peak_ms
FROM r LEFT JOIN service_methods m USING (endpoint_id) GROUP BY r.endpoint_id, run
"""

WEEK_OVER_WEEK_LATENCY_SQL = f"""
WITH {_ZONE_EPS},
x AS (
  SELECT api_name, latency_us AS v, ts >= TIMESTAMP '2024-09-16 17:00:00' AS after
  FROM {_DISTINCT_REQUESTS} r JOIN zone_eps USING (endpoint_id)
  WHERE ts >= TIMESTAMP '2024-09-09 17:00:00' AND ts < TIMESTAMP '2024-09-23 17:00:00'
    AND {_USABLE} IS NOT NULL AND api_name IS NOT NULL
), pairs AS (
  SELECT a.api_name, avg(CASE WHEN b.v > a.v THEN 1.0 WHEN b.v = a.v THEN 0.5 ELSE 0.0 END) AS slower
  FROM x a JOIN x b ON a.api_name = b.api_name AND NOT a.after AND b.after GROUP BY 1
)
SELECT api_name, count(*) FILTER (WHERE NOT after) AS n_before, count(*) FILTER (WHERE after) AS n_after,
       quantile_cont(v, 0.5) FILTER (WHERE NOT after) AS p50_before_us, quantile_cont(v, 0.5) FILTER (WHERE after) AS p50_after_us,
       quantile_cont(v, 0.9) FILTER (WHERE NOT after) AS p90_before_us, quantile_cont(v, 0.9) FILTER (WHERE after) AS p90_after_us,
       any_value(slower) AS slower
FROM x LEFT JOIN pairs USING (api_name) GROUP BY api_name ORDER BY api_name
"""

RESTATED_BAND_COUNTS_SQL = f"""
WITH {_ZONE_EPS},
req AS (
  SELECT DISTINCT request_id, endpoint_id, ts, received_ts, latency_us FROM api_requests
  WHERE ts >= TIMESTAMP '2024-09-09 17:00:00' AND ts < TIMESTAMP '2024-09-25 17:00:00'
),
first_pts AS (
  SELECT endpoint_id, date_trunc('minute', ts) AS b, avg({_USABLE}) AS v FROM req
  WHERE received_ts < date_trunc('day', ts + INTERVAL 7 HOUR) + INTERVAL 17 HOUR GROUP BY 1, 2
),
final_pts AS (SELECT endpoint_id, date_trunc('minute', ts) AS b, avg({_USABLE}) AS v FROM req GROUP BY 1, 2),
banded AS (
  SELECT CAST(l.b + INTERVAL 7 HOUR AS DATE) AS day, api_name, {_band(_ms('f.v'))} AS early, {_band(_ms('l.v'))} AS late
  FROM final_pts l JOIN zone_eps USING (endpoint_id) LEFT JOIN first_pts f ON f.endpoint_id = l.endpoint_id AND f.b = l.b
)
SELECT day, api_name,
       CASE WHEN count(early) > 0 THEN count(*) FILTER (WHERE early = 'green') END AS green_first,
       CASE WHEN count(early) > 0 THEN count(*) FILTER (WHERE early = 'yellow') END AS yellow_first,
       CASE WHEN count(early) > 0 THEN count(*) FILTER (WHERE early = 'red') END AS red_first,
       CASE WHEN count(late) > 0 THEN count(*) FILTER (WHERE late = 'green') END AS green_final,
       CASE WHEN count(late) > 0 THEN count(*) FILTER (WHERE late = 'yellow') END AS yellow_final,
       CASE WHEN count(late) > 0 THEN count(*) FILTER (WHERE late = 'red') END AS red_final,
       count(*) FILTER (WHERE early IS DISTINCT FROM late) AS changed
FROM banded WHERE api_name IS NOT NULL GROUP BY 1, 2 HAVING count(early) + count(late) > 0 ORDER BY 1, 2
"""

COMPLETE_MINUTE_POINTS_SQL = f"""
WITH e AS (
  SELECT endpoint_id, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS b, min(value) AS v
  FROM metric_points
  WHERE metric_id = 'service.method.latency:avg' AND resolution = '1m' AND value >= 0 AND NOT isnan(value) AND NOT isinf(value)
    AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY 1, 2 HAVING count(DISTINCT value) = 1
), both_sources AS (
  SELECT coalesce(e.endpoint_id, l.endpoint_id) AS endpoint_id, coalesce(e.b, l.b) AS bucket_ts,
         coalesce(v, avg_us) AS avg_us, CASE WHEN v IS NOT NULL THEN 'exported' ELSE 'requests' END AS source
  FROM e FULL JOIN {_MINUTE_POINTS} l ON e.endpoint_id = l.endpoint_id AND e.b = l.b
)
SELECT endpoint_id, bucket_ts, m.api_name, avg_us, source FROM both_sources LEFT JOIN service_methods m USING (endpoint_id)
"""

LATENCY_UNDER_LOAD_SQL = """
WITH served AS (
  SELECT DISTINCT request_id, service_name, epoch_us(ts) AS began, epoch_us(ts) + CAST(floor(latency_us) AS BIGINT) AS ended,
         latency_us, coalesce(is_server_error, false) AS failed
  FROM api_requests JOIN service_methods USING (endpoint_id)
  WHERE latency_us >= 0 AND NOT isnan(latency_us) AND NOT isinf(latency_us)
), loaded AS (
  SELECT a.request_id, a.service_name, a.latency_us, a.failed, count(*) AS in_flight
  FROM served a JOIN served b ON a.service_name = b.service_name AND b.began <= a.began AND b.ended >= a.began
  GROUP BY ALL
)
SELECT service_name, in_flight, count(*) AS requests, 100.0 * count(*) FILTER (WHERE failed) / count(*) AS error_rate,
       quantile_cont(latency_us, 0.5) AS p50_us, quantile_cont(latency_us, 0.7) AS p70_us, quantile_cont(latency_us, 0.9) AS p90_us
FROM loaded GROUP BY 1, 2
"""
