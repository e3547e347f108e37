"""DuckDB SQL for the segment summary queries."""

from tillscope.plans.inputs_sql import WITH_SEGMENTS, round_to_cents

_WITH_SEGMENT_STATS = f"""{WITH_SEGMENTS},
figures AS (
    SELECT segment_order, segment, count(customer_id) AS customers,
        coalesce(sum(monetary), 0) AS spend, median(monetary::DECIMAL(38, 5)) AS exact_median,
        avg(frequency) AS frequency_mean, median(frequency::DOUBLE) AS frequency_median,
        stddev_samp(frequency) AS frequency_std,
        avg(monetary) AS monetary_mean, median(monetary::DOUBLE) AS monetary_median,
        stddev_samp(monetary) AS monetary_std
    FROM segments LEFT JOIN segmented USING (segment) GROUP BY segment_order, segment)"""

SEGMENT_SIZES = (
    f"{_WITH_SEGMENT_STATS} SELECT segment_order, segment, customers FROM figures"
)

SEGMENT_PROFILES = (
    f"{_WITH_SEGMENT_STATS} SELECT * EXCLUDE (spend, exact_median) FROM figures"
)

SEGMENT_INSIGHTS = f"""{_WITH_SEGMENT_STATS}
SELECT segment_order, segment, customers, (sum(customers) OVER ())::BIGINT AS total_customers,
    {round_to_cents("100 * customers", "sum(customers) OVER ()")} AS share_percent,
    frequency_mean, frequency_median, monetary_mean, monetary_median
FROM figures"""

SEGMENT_CHARACTERISTICS = f"""{WITH_SEGMENTS}
SELECT segment_order, segment, count(customer_id) AS customers,
    avg(recency_days) AS recency_days_mean, avg(recency_score) AS recency_score_mean,
    avg(frequency_score) AS frequency_score_mean, avg(monetary_score) AS monetary_score_mean
FROM segments LEFT JOIN segmented USING (segment) GROUP BY segment_order, segment"""

SEGMENT_REVENUE = f"""{_WITH_SEGMENT_STATS}
SELECT segment_order, segment, customers, {round_to_cents("spend")} AS revenue,
    {round_to_cents("100 * spend", "sum(spend) OVER ()")} AS revenue_share_percent,
    {round_to_cents("spend", "customers")} AS monetary_mean, {round_to_cents("exact_median")} AS monetary_median
FROM figures"""

SCORE_DISTRIBUTION = WITH_SEGMENTS + " UNION ALL ".join(f"""
    SELECT '{metric}' AS metric, {metric}_score AS score, count(*) AS customers
    FROM segmented GROUP BY score""" for metric in ("recency", "frequency", "monetary"))

SEGMENT_MONETARY_BOX = f"""{WITH_SEGMENTS},
spends AS (SELECT segment, monetary::DECIMAL(35, 6) AS spend FROM segmented),
boxes AS (
    SELECT segment, quantile_cont(spend, 0.25) AS low, quantile_cont(spend, 0.5) AS middle,
        quantile_cont(spend, 0.75) AS high
    FROM spends GROUP BY segment),
fenced AS (
    SELECT *, spend BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside
    FROM spends JOIN boxes USING (segment))
SELECT segment, count(*) AS customers, low::DOUBLE AS q1, middle::DOUBLE AS median,
    high::DOUBLE AS q3, least(min(spend) FILTER (inside), low)::DOUBLE AS whisker_low,
    greatest(max(spend) FILTER (inside), high)::DOUBLE AS whisker_high,
    count(*) FILTER (NOT inside) AS hidden_outliers
FROM fenced GROUP BY segment, low, middle, high"""

_WITH_POINTS = f"""{WITH_SEGMENTS},
points AS (
    SELECT unnest(['frequency_vs_monetary', 'recency_days_vs_monetary',
            'recency_days_vs_frequency']) AS panel,
        customer_id, segment,
        unnest([frequency, recency_days, recency_days])::DOUBLE AS x,
        unnest([monetary, monetary, frequency])::DOUBLE AS y
    FROM segmented)"""

CHART_TABLES = f"{_WITH_POINTS} SELECT * FROM points"

METRIC_PAIR_BINS = f"""{_WITH_POINTS}
SELECT panel, segment, (length(bin(floor(x + 1)::HUGEINT)) - 1)::INTEGER AS x_bin,
    (length(bin(floor(y + 1)::HUGEINT)) - 1)::INTEGER AS y_bin, count(*) AS customers
FROM points GROUP BY ALL"""

INSIGHTS_REPORT = f"""{_WITH_SEGMENT_STATS},
pairs(listed, pair, r) AS (
    SELECT 1, 'recency_days_vs_frequency', corr(recency_days, frequency) FROM segmented
    UNION ALL SELECT 2, 'recency_days_vs_monetary', corr(recency_days, monetary) FROM segmented
    UNION ALL SELECT 3, 'frequency_vs_monetary', corr(frequency, monetary) FROM segmented),
strongest AS (SELECT * FROM pairs WHERE isfinite(r) ORDER BY round(abs(r), 13) DESC, listed LIMIT 1)
SELECT sum(customers)::BIGINT AS total_customers, {round_to_cents("sum(spend)")} AS total_revenue,
    first(segment ORDER BY monetary_mean DESC NULLS LAST, segment_order) AS strongest_segment,
    first(segment ORDER BY monetary_mean NULLS LAST, segment_order) AS weakest_segment,
    first(segment ORDER BY customers DESC, segment_order) AS largest_segment,
    first(segment ORDER BY customers, segment_order) AS smallest_segment,
    first(segment ORDER BY {round_to_cents("spend")} DESC, segment_order) AS highest_revenue_segment,
    first(segment ORDER BY {round_to_cents("spend")}, segment_order) AS lowest_revenue_segment,
    {round_to_cents("100 * max(spend)", "sum(spend)")} AS highest_revenue_share_percent,
    (SELECT pair FROM strongest) AS strongest_pair, (SELECT r FROM strongest) AS strongest_r
FROM figures"""

SEGMENT_RANKING = (
    f"SELECT * EXCLUDE (strongest_pair, strongest_r) FROM ({INSIGHTS_REPORT})"
)
