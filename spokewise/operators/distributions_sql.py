"""DuckDB subqueries for chart statistics, given a group column ``g`` and a value column ``v``."""


def equal_width_bin(value: str) -> str:
    """Build an expression assigning a value with at most two decimal places to one of 30 bins."""
    low = f"min({value}) OVER ()"
    high = f"max({value}) OVER ()"
    offset = f"(({value} - {low}) * 100)::HUGEINT"
    span = f"(({high} - {low}) * 100)::HUGEINT"
    return f"coalesce((58 * {offset} + 3 * {span} - 1) // nullif(2 * {span}, 0), 1)::BIGINT"


def histogram(table: str) -> str:
    """Build a subquery that counts values per group and bin, including empty bins."""
    return f"""(
        WITH binned AS (SELECT g, v, {equal_width_bin("v")} AS b FROM {table}),
        edges AS (
            SELECT min(v)::DOUBLE AS low, if(min(v) = max(v), 1, 30) AS bins,
                if(min(v) = max(v), 0.1, (max(v) - min(v))::DOUBLE / 29) AS width
            FROM binned
        ), slots AS (
            SELECT g, unnest(range(1, (SELECT bins FROM edges) + 1)) AS bin
            FROM (SELECT DISTINCT g FROM binned)
        )
        SELECT slots.g, bin, (SELECT low + (bin - 1.5) * width FROM edges) AS lower,
            (SELECT low + (bin - 0.5) * width FROM edges) AS upper, count(v) AS count
        FROM slots LEFT JOIN binned ON slots.g IS NOT DISTINCT FROM binned.g AND bin = b
        GROUP BY slots.g, bin)"""


def with_iqr_fences(table: str) -> str:
    """Build a subquery that adds each row's value, group quartiles and IQR fences, in cents."""
    return f"""(
        SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM (
            SELECT *, quantile_cont(cents, 0.25) OVER whole AS q1,
                quantile_cont(cents, 0.5) OVER whole AS q2,
                quantile_cont(cents, 0.75) OVER whole AS q3
            FROM (SELECT *, (v * 100)::HUGEINT::DOUBLE AS cents FROM {table})
            WINDOW whole AS (PARTITION BY g)))"""


def box_stats(table: str) -> str:
    """Build a subquery that computes quartiles, whiskers and outlier counts per group."""
    return f"""(
        SELECT g, count(*) AS n, least(min(cents) FILTER (cents >= low), q1) / 100 AS whisker_low,
            q1 / 100 AS q1, q2 / 100 AS median, q3 / 100 AS q3,
            greatest(max(cents) FILTER (cents <= high), q3) / 100 AS whisker_high,
            count(*) FILTER (cents NOT BETWEEN low AND high) AS n_outliers
        FROM {with_iqr_fences(table)} GROUP BY g, q1, q2, q3)"""


def density(table: str) -> str:
    """Build a subquery for a Gaussian kernel density estimate at 512 points per group."""
    return f"""(
        WITH observed AS (SELECT g, v::DOUBLE AS v FROM {table}),
        curves AS (
            SELECT g, count(*) AS n, 0.9 * count(*) ** -0.2 * coalesce(
                nullif(least(
                    stddev_samp(v), (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / 1.34), 0),
                nullif(stddev_samp(v), 0), nullif(abs(min(v)), 0), 1) AS bandwidth
            FROM observed GROUP BY g HAVING count(*) >= 2
        ), points AS (
            SELECT *, (SELECT min(v) FROM observed)
                + (point - 1) * (SELECT (max(v) - min(v)) / 511 FROM observed) AS x
            FROM (SELECT *, unnest(range(1, 513)) AS point FROM curves)
        ), heights AS (
            SELECT points.g, point, x, bandwidth,
                sum(copies * exp(-0.5 * ((x - v) / bandwidth) ** 2)
                    / (n * bandwidth * sqrt(2 * pi()))) AS height
            FROM points JOIN (SELECT g, v, count(*) AS copies FROM observed GROUP BY ALL) AS masses
                ON points.g IS NOT DISTINCT FROM masses.g
            GROUP BY ALL
        )
        SELECT g, point, x, bandwidth, if(height < 1e-30, 0, height) AS density FROM heights)"""
