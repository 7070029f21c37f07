"""DuckDB SQL equivalents of the queries in :mod:`foldcensus.queries.monitoring`."""

from foldcensus.queries.shared_sql import parse_decimal_sql


def counter_rates_sql(samples: str) -> str:
    """Return SQL for the windowed rates of all counters in the ``samples`` relation."""
    return f"""
        SELECT metric, instance, label_text, to_timestamp(minute * 60) AS window_end,
               count(*) AS n_samples,
               sum(CASE WHEN value < previous THEN value ELSE value - previous END)
                   / ((max(epoch_us(ts)) - min(epoch_us(ts))) / 1e6) AS rate
        FROM (
            SELECT *, lag(value) OVER (
                PARTITION BY metric, instance, label_text, minute ORDER BY ts
            ) AS previous
            FROM (
                SELECT DISTINCT metric, instance, label_text, ts, value,
                       floor(epoch(ts) / 60) + unnest([1, 2, 3, 4, 5]) AS minute
                FROM {samples}
                WHERE isfinite(value)
                  AND (ends_with(metric, '_total') OR metric = 'merizo_search_failed')
            )
        ) GROUP BY ALL HAVING count(*) >= 2
    """


def failure_panel(samples: str) -> str:
    """Return SQL for the total failure rate per window in the ``samples`` relation."""
    return f"""
        SELECT window_end, count(*) AS n_series, sum(rate) AS rate
        FROM ({counter_rates_sql(samples)}) WHERE metric = 'merizo_search_failed' GROUP BY ALL
    """


def _usage_percent_sql(samples: str, available_metric: str, total_metric: str) -> str:
    return f"""
        SELECT DISTINCT instance, label_text, ts, 100 * (1 - a.value / nullif(b.value, 0)) AS pct
        FROM {samples} a JOIN {samples} b USING (instance, label_text, ts)
        WHERE a.metric = '{available_metric}' AND b.metric = '{total_metric}'
          AND isfinite(a.value) AND isfinite(b.value)
    """


def memory_panel_sql(samples: str) -> str:
    """Return SQL for the memory usage percentages in the ``samples`` relation."""
    return _usage_percent_sql(
        samples, "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes"
    )


def _label_value_sql(label_name: str) -> str:
    label_pattern = r"""'([^,=]*)="((?:[^"\\]|\\.)*)"'"""
    return f"""regexp_extract_all(label_text, {label_pattern}, 2)
        [list_position(regexp_extract_all(label_text, {label_pattern}, 1), '{label_name}')]"""


COUNTER_RATES = counter_rates_sql("metric_samples")

FAILURE_RATE = failure_panel("metric_samples")

MEMORY_USAGE = memory_panel_sql("metric_samples")

CPU_USAGE = f"""
    SELECT instance, window_end, count(*) AS n_cpus, 100 - 100 * avg(rate) AS pct
    FROM ({COUNTER_RATES})
    WHERE metric = 'node_cpu_seconds_total' AND {_label_value_sql("mode")} = 'idle' GROUP BY ALL
"""

NETWORK_THROUGHPUT = f"""
    WITH rates AS ({COUNTER_RATES})
    SELECT instance, window_end, count(*) AS n_devices, sum(a.rate + b.rate) AS bytes_per_s
    FROM rates a JOIN rates b USING (instance, label_text, window_end)
    WHERE a.metric = 'node_network_receive_bytes_total'
      AND b.metric = 'node_network_transmit_bytes_total'
    GROUP BY ALL
"""

_FILESYSTEM_USAGE = _usage_percent_sql(
    "metric_samples", "node_filesystem_avail_bytes", "node_filesystem_size_bytes"
)

DISK_USAGE = f"""
    SELECT instance, label_text, ts, {_label_value_sql("mountpoint")} AS mountpoint, pct FROM ({_FILESYSTEM_USAGE})
    WHERE {_label_value_sql("fstype")} IS DISTINCT FROM 'tmpfs' AND mountpoint IS DISTINCT FROM '/boot'
"""

MONITOR_DASHBOARD = f"""
    SELECT 'memory' AS panel, instance, label_text, ts, pct AS value FROM ({MEMORY_USAGE})
    UNION ALL SELECT 'disk', instance, label_text, ts, pct FROM ({DISK_USAGE})
    UNION ALL SELECT 'failures', '', '', window_end, rate FROM ({FAILURE_RATE})
    UNION ALL SELECT 'cpu', instance, '', window_end, pct FROM ({CPU_USAGE})
    UNION ALL SELECT 'network', instance, '', window_end, bytes_per_s FROM ({NETWORK_THROUGHPUT})
"""

MEMORY_PRESSURE_EPISODES = f"""
    SELECT instance, label_text, min(ts) AS started_at, max(ts) AS ended_at,
           count(*) AS n_readings, max(pct) AS peak_pct
    FROM (
        SELECT *, sum(opens) OVER (PARTITION BY instance, label_text ORDER BY ts) AS episode
        FROM (
            SELECT *, CASE WHEN lag(pct) OVER w > 80
                            AND epoch_us(ts) - epoch_us(lag(ts) OVER w) <= 60e6
                           THEN 0 ELSE 1 END AS opens
            FROM ({MEMORY_USAGE}) WHERE pct IS NOT NULL
            WINDOW w AS (PARTITION BY instance, label_text ORDER BY ts)
        )
    ) WHERE pct > 80 GROUP BY instance, label_text, episode
"""

CALL_MEMORY_PEAKS = f"""
    SELECT call_id, c.instance, exit_code, count(pct) AS n_readings, max(pct) AS peak_pct
    FROM tool_calls c LEFT JOIN ({MEMORY_USAGE}) m
        ON c.instance = m.instance AND ts BETWEEN started_at AND ended_at
    GROUP BY ALL
"""

LOAD_METRIC_SCRAPES = rf"""
    SELECT scrape_id, part.metric AS metric, coalesce(part.labels, '') AS label_text, instance,
           scraped_at AS ts, {parse_decimal_sql("part.number")} AS value
    FROM (
        SELECT *, regexp_extract(
            line,
            '^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{{(.*)\}})? '
                || '([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]Inf)$',
            ['metric', 'labels', 'number']
        ) AS part
        FROM (
            SELECT scrape_id, instance, scraped_at, unnest(string_split(body, chr(10))) AS line,
                   generate_subscripts(string_split(body, chr(10)), 1) AS line_no
            FROM metric_scrapes
        )
    ) WHERE part.metric <> ''
    QUALIFY row_number() OVER (PARTITION BY scrape_id, metric, label_text ORDER BY line_no) = 1
"""
