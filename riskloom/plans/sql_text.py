"""Building blocks for the DuckDB reference SQL kept beside the jobs.

The jobs' own tests run this SQL over the same Parquet tables and compare results.
"""

from riskloom.schemas import V_COLUMNS


def nn(c: str) -> str:
    """NaN as NULL."""
    return f"(CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END)"


CLEAN_SQL = (
    "SELECT txn_id, " + nn("Time") + " AS Time, " + nn("Amount") + " AS Amount, Class, "
    + ", ".join(f"{nn(c)} AS {c}" for c in V_COLUMNS)
    + " FROM card_txn WHERE " + nn("Amount") + " IS NOT NULL AND Class IS NOT NULL"
)

SPLIT_SQL = (
    "SELECT *, CASE WHEN position < floor(0.8 * n) THEN 'train' ELSE 'stream' END AS part FROM ("
    "SELECT *, row_number() OVER (ORDER BY Time, txn_id) - 1 AS position, count(*) OVER () AS n "
    f"FROM ({CLEAN_SQL}))"
)

# DuckDB's arg_max skips rows whose value is NULL, so the last row's label is found by rank.
LATEST_LABELS_SQL = (
    "SELECT lt, la, Class FROM (SELECT " + nn("Time") + " AS lt, " + nn("Amount") + " AS la, Class, "
    "row_number() OVER (PARTITION BY " + nn("Time") + ", " + nn("Amount") + " ORDER BY txn_id DESC) AS rn "
    "FROM card_txn) WHERE rn = 1"
)

LABELED_LOG_SQL = (
    "SELECT s.*, l.Class FROM score_log s LEFT JOIN (" + LATEST_LABELS_SQL + ") l "
    "ON s.Time IS NOT DISTINCT FROM l.lt AND s.Amount IS NOT DISTINCT FROM l.la"
)

TRAIN_SQL = f"SELECT * FROM ({SPLIT_SQL}) WHERE part = 'train'"
STREAM_SQL = f"SELECT * FROM ({SPLIT_SQL}) WHERE part = 'stream'"


def _bin_sql(v: str = "v") -> str:
    return " + ".join(f"({v} >= lo + {i} * ((hi - lo) / 10))::INTEGER" for i in range(1, 10))


def psi_sql(col: str, ref_sql: str, cur_sql: str, name_col: str = "column_name") -> str:
    """PSI of one column between two row sets, as one row."""
    return (
        f"WITH r AS (SELECT {nn(col)} AS v FROM ({ref_sql}) WHERE {nn(col)} IS NOT NULL), "
        f"c AS (SELECT {nn(col)} AS v FROM ({cur_sql}) WHERE {nn(col)} IS NOT NULL), "
        "b AS (SELECT least((SELECT min(v) FROM r), (SELECT min(v) FROM c)) AS lo, "
        "greatest((SELECT max(v) FROM r), (SELECT max(v) FROM c)) AS hi), "
        f"rb AS (SELECT {_bin_sql()} AS bin FROM r, b), cb AS (SELECT {_bin_sql()} AS bin FROM c, b), "
        "g AS (SELECT range AS bin FROM range(10)), "
        "s AS (SELECT ((SELECT count(*) FROM rb WHERE rb.bin = g.bin) + 1)::DOUBLE / ((SELECT count(*) FROM r) + 10) AS rs, "
        "((SELECT count(*) FROM cb WHERE cb.bin = g.bin) + 1)::DOUBLE / ((SELECT count(*) FROM c) + 10) AS cs FROM g), "
        "p AS (SELECT CASE WHEN (SELECT lo FROM b) = (SELECT hi FROM b) THEN 0.0 "
        "ELSE (SELECT sum((cs - rs) * ln(cs / rs)) FROM s) END AS psi, "
        "(SELECT lo FROM b) = (SELECT hi FROM b) AS flat) "
        f"SELECT '{col}' AS {name_col}, psi, CASE WHEN flat THEN 'no_variation' WHEN psi > 0.25 THEN 'high_drift' "
        "WHEN psi > 0.1 THEN 'moderate_drift' WHEN psi > 0.05 THEN 'low_drift' ELSE 'stable' END AS status, "
        "(SELECT count(*) FROM r)::BIGINT AS ref_count, (SELECT count(*) FROM c)::BIGINT AS cur_count FROM p")


def ks_pvalue_sql(d: str, n: str, m: str) -> str:
    lam = f"({d} * sqrt({n}::DOUBLE * {m} / ({n} + {m})))"
    series = " + ".join(f"({(-1) ** (k - 1)}.0 * exp(-2.0 * {k * k} * {lam} * {lam}))" for k in range(1, 101))
    return f"(CASE WHEN {lam} < 0.2 THEN 1.0 ELSE least(greatest(2 * ({series}), 0.0), 1.0) END)"


def ks_sql(col: str, ref_sql: str, cur_sql: str) -> str:
    """KS statistic and p-value of one column, as one row."""
    return (
        f"WITH r AS (SELECT {nn(col)} AS v FROM ({ref_sql}) WHERE {nn(col)} IS NOT NULL), "
        f"c AS (SELECT {nn(col)} AS v FROM ({cur_sql}) WHERE {nn(col)} IS NOT NULL), "
        "k AS (SELECT v, sum(isr) AS rc, sum(1 - isr) AS cc FROM (SELECT v, 1 AS isr FROM r UNION ALL "
        "SELECT v, 0 FROM c) GROUP BY v), "
        "f AS (SELECT sum(rc) OVER (ORDER BY v) / (SELECT count(*) FROM r) AS fr, "
        "sum(cc) OVER (ORDER BY v) / (SELECT count(*) FROM c) AS fc FROM k), "
        "d AS (SELECT max(abs(fr - fc)) AS d, (SELECT count(*) FROM r) AS n, (SELECT count(*) FROM c) AS m FROM f) "
        f"SELECT '{col}' AS column_name, d AS ks_statistic, {ks_pvalue_sql('d', 'n', 'm')} AS p_value FROM d")
