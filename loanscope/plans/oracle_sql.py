"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a standalone query over the portfolio tables registered as
views under their own names (``cuotas``, ``creditos``, ``escenarios`` ...).
The test suite runs them in DuckDB and compares the rows with the Spark jobs.
"""

from __future__ import annotations


def _date(x: str) -> str:
    """The ledger date rule: three layouts, real dates only, else null."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({x}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:[0-5]\\d') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({x}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({x}, '%m/%d/%Y') END)"
    )


def _amount(x: str) -> str:
    """The ledger amount rule: optional '-', digits, optional decimals, else null."""
    return f"(CASE WHEN regexp_full_match({x}, '-?\\d+(\\.\\d+)?') THEN TRY_CAST({x} AS DOUBLE) END)"


def _components(grace: str = "5") -> str:
    return f"""
    lines AS (
      SELECT credito, row_seq,
             {_date('fechaEsperadaPago')} AS due,
             {_date('fechaPagoRecibido')} AS paid,
             {_amount('cuotaEsperada')} AS amount_due,
             {_amount('totalTrans')} AS amount_paid,
             {_amount('saldoCapitalActual')} AS balance,
             {_amount('totalDesembolso')} AS principal,
             {_amount('cobranzaTrans')} AS collection
      FROM cuotas WHERE categoriaProductoCrediticio = 'MOTOS'
    ), state AS (
      SELECT credito,
             count(due) AS n_due,
             count(*) FILTER (WHERE paid > due + INTERVAL ({grace}) DAY) AS n_late,
             sum(coalesce(amount_paid, 0)) AS sum_paid,
             sum(coalesce(amount_due, 0)) AS sum_due,
             arg_max(balance, row_seq) FILTER (WHERE balance IS NOT NULL) AS last_balance,
             arg_min(principal, row_seq) FILTER (WHERE principal IS NOT NULL) AS first_principal,
             count(*) FILTER (WHERE collection > 0) AS n_collection
      FROM lines GROUP BY credito
    ), components AS (
      SELECT credito,
             CASE WHEN n_due = 0 THEN 0.0 ELSE n_late::DOUBLE / n_due END AS late_payment_ratio,
             CASE WHEN sum_due = 0 THEN 1.0 ELSE sum_paid / sum_due END AS payment_coverage_ratio,
             CASE WHEN last_balance IS NULL OR first_principal IS NULL OR first_principal = 0 THEN 0.0
                  ELSE last_balance / first_principal END AS outstanding_balance_ratio,
             n_collection::BIGINT AS collection_activity_count
      FROM state
    )"""


def _scores() -> str:
    return _components() + """, bounds AS (
      SELECT min(late_payment_ratio) AS l0, max(late_payment_ratio) AS l1,
             min(payment_coverage_ratio) AS c0, max(payment_coverage_ratio) AS c1,
             min(outstanding_balance_ratio) AS b0, max(outstanding_balance_ratio) AS b1,
             min(collection_activity_count) AS k0, max(collection_activity_count) AS k1
      FROM components
    ), scores AS (
      SELECT credito,
             0.4 * (CASE WHEN l1 > l0 THEN (late_payment_ratio - l0) / (l1 - l0) ELSE 0 END)
           + 0.4 * (1 - CASE WHEN c1 > c0 THEN (payment_coverage_ratio - c0) / (c1 - c0) ELSE 0 END)
           + 0.2 * (CASE WHEN b1 > b0 THEN (outstanding_balance_ratio - b0) / (b1 - b0) ELSE 0 END)
           + 0.0 * (CASE WHEN k1 > k0 THEN (collection_activity_count - k0)::DOUBLE / (k1 - k0) ELSE 0 END) AS risk_score,
             late_payment_ratio, payment_coverage_ratio, outstanding_balance_ratio, collection_activity_count
      FROM components, bounds
    )"""


# Per-loan raw components of the motorcycle rows.
RISK_COMPONENTS_SQL = "WITH" + _components() + "\nSELECT * FROM components"

# Default-parameter risk scores.
RISK_SCORES_SQL = "WITH" + _scores() + "\nSELECT * FROM scores"

# Components min-max scaled over the scored portfolio.
SCALED_COMPONENTS_SQL = "WITH" + _scores() + """
SELECT credito,
       CASE WHEN l1 > l0 THEN (late_payment_ratio - l0) / (l1 - l0) ELSE 0.0 END AS late_payment_ratio_scaled,
       CASE WHEN c1 > c0 THEN (payment_coverage_ratio - c0) / (c1 - c0) ELSE 0.0 END AS payment_coverage_ratio_scaled,
       CASE WHEN b1 > b0 THEN (outstanding_balance_ratio - b0) / (b1 - b0) ELSE 0.0 END AS outstanding_balance_ratio_scaled,
       CASE WHEN k1 > k0 THEN (collection_activity_count - k0)::DOUBLE / (k1 - k0) ELSE 0.0 END AS collection_activity_count_scaled
FROM components, bounds"""

# Late and collection flags of each motorcycle ledger line.
INSTALMENT_FLAGS_SQL = f"""
SELECT row_seq, credito,
       CASE WHEN {_date('fechaPagoRecibido')} > {_date('fechaEsperadaPago')} + INTERVAL 5 DAY THEN 1 ELSE 0 END::INTEGER AS late_payment,
       CASE WHEN {_amount('cobranzaTrans')} > 0 THEN 1 ELSE 0 END::INTEGER AS collection_activity
FROM cuotas WHERE categoriaProductoCrediticio = 'MOTOS'"""

# Summary statistics of the score and components.
DESCRIBE_SCORES_SQL = "WITH" + _scores() + """, long AS (
  SELECT 'risk_score' AS "column", risk_score AS v FROM scores
  UNION ALL SELECT 'late_payment_ratio', late_payment_ratio FROM scores
  UNION ALL SELECT 'payment_coverage_ratio', payment_coverage_ratio FROM scores
  UNION ALL SELECT 'outstanding_balance_ratio', outstanding_balance_ratio FROM scores
  UNION ALL SELECT 'collection_activity_count', collection_activity_count::DOUBLE FROM scores
)
SELECT "column", count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long GROUP BY 1"""

# IQR outliers of the risk score.
SCORE_OUTLIERS_IQR_SQL = "WITH" + _scores() + """, q AS (
  SELECT quantile_cont(risk_score, 0.25) AS q1, quantile_cont(risk_score, 0.75) AS q3 FROM scores
), b AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q)
SELECT credito, risk_score, CASE WHEN risk_score < lower_bound THEN 'low' ELSE 'high' END AS side, lower_bound, upper_bound
FROM scores, b WHERE risk_score < lower_bound OR risk_score > upper_bound"""

# Three-sigma outliers of the risk score.
SCORE_OUTLIERS_ZSCORE_SQL = "WITH" + _scores() + """, m AS (
  SELECT avg(risk_score) AS mu, stddev_samp(risk_score) AS sd FROM scores
), b AS (SELECT mu - 3 * sd AS lower_bound, mu + 3 * sd AS upper_bound FROM m WHERE sd > 0)
SELECT credito, risk_score, CASE WHEN risk_score < lower_bound THEN 'low' ELSE 'high' END AS side, lower_bound, upper_bound
FROM scores, b WHERE risk_score < lower_bound OR risk_score > upper_bound"""

# Box-plot statistics of the risk score.
SCORE_BOX_STATS_SQL = "WITH" + _scores() + """, q AS (
  SELECT quantile_cont(risk_score, 0.25) AS q1, quantile_cont(risk_score, 0.5) AS median,
         quantile_cont(risk_score, 0.75) AS q3 FROM scores
)
SELECT q1, median, q3,
       min(risk_score) FILTER (WHERE risk_score >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(risk_score) FILTER (WHERE risk_score <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE risk_score < q1 - 1.5 * (q3 - q1) OR risk_score > q3 + 1.5 * (q3 - q1))::BIGINT AS n_fliers
FROM scores, q GROUP BY q1, median, q3"""

# Per-workbook scoring: each source_file is its own portfolio.
RISK_SCORES_PER_WORKBOOK_SQL = """
WITH lines AS (
  SELECT source_file, credito, row_seq,
         """ + _date('fechaEsperadaPago') + """ AS due,
         """ + _date('fechaPagoRecibido') + """ AS paid,
         """ + _amount('cuotaEsperada') + """ AS amount_due,
         """ + _amount('totalTrans') + """ AS amount_paid,
         """ + _amount('saldoCapitalActual') + """ AS balance,
         """ + _amount('totalDesembolso') + """ AS principal,
         """ + _amount('cobranzaTrans') + """ AS collection
  FROM cuotas WHERE categoriaProductoCrediticio = 'MOTOS'
), state AS (
  SELECT source_file, credito, count(due) AS n_due,
         count(*) FILTER (WHERE paid > due + INTERVAL 5 DAY) AS n_late,
         sum(coalesce(amount_paid, 0)) AS sum_paid, sum(coalesce(amount_due, 0)) AS sum_due,
         arg_max(balance, row_seq) FILTER (WHERE balance IS NOT NULL) AS last_balance,
         arg_min(principal, row_seq) FILTER (WHERE principal IS NOT NULL) AS first_principal,
         count(*) FILTER (WHERE collection > 0) AS n_collection
  FROM lines GROUP BY source_file, credito
), c AS (
  SELECT source_file, credito,
         CASE WHEN n_due = 0 THEN 0.0 ELSE n_late::DOUBLE / n_due END AS late_payment_ratio,
         CASE WHEN sum_due = 0 THEN 1.0 ELSE sum_paid / sum_due END AS payment_coverage_ratio,
         CASE WHEN last_balance IS NULL OR first_principal IS NULL OR first_principal = 0 THEN 0.0
              ELSE last_balance / first_principal END AS outstanding_balance_ratio,
         n_collection::BIGINT AS collection_activity_count
  FROM state
), b AS (
  SELECT source_file, min(late_payment_ratio) AS l0, max(late_payment_ratio) AS l1,
         min(payment_coverage_ratio) AS c0, max(payment_coverage_ratio) AS c1,
         min(outstanding_balance_ratio) AS b0, max(outstanding_balance_ratio) AS b1,
         min(collection_activity_count) AS k0, max(collection_activity_count) AS k1
  FROM c GROUP BY source_file
)
SELECT c.source_file, credito,
       0.4 * (CASE WHEN l1 > l0 THEN (late_payment_ratio - l0) / (l1 - l0) ELSE 0 END)
     + 0.4 * (1 - CASE WHEN c1 > c0 THEN (payment_coverage_ratio - c0) / (c1 - c0) ELSE 0 END)
     + 0.2 * (CASE WHEN b1 > b0 THEN (outstanding_balance_ratio - b0) / (b1 - b0) ELSE 0 END)
     + 0.0 * (CASE WHEN k1 > k0 THEN (collection_activity_count - k0)::DOUBLE / (k1 - k0) ELSE 0 END) AS risk_score,
       late_payment_ratio, payment_coverage_ratio, outstanding_balance_ratio, collection_activity_count
FROM c JOIN b ON c.source_file = b.source_file"""

LEDGER_COLUMNS = (
    "row_seq", "source_file", "credito", "categoriaProductoCrediticio", "numeroCuota", "fechaDesembolso",
    "fechaEsperadaPago", "fechaPagoRecibido", "fechaRegistro", "fechaTRansaccion", "reglaCobranza",
    "cuotaEsperada", "totalTrans", "saldoCapitalActual", "totalDesembolso", "cobranzaTrans", "medioPago", "observacion",
)
LEDGER_TEXT_COLUMNS = tuple(c for c in LEDGER_COLUMNS if c not in ("row_seq", "numeroCuota"))
REGISTER_COLUMNS = (
    "numeroCredito", "source_file", "nombreCliente", "fechaNacimiento", "genero", "estadoCivil", "personasACargo",
    "nivelEducativo", "ocupacion", "tipoVivienda", "ciudad", "departamento", "ingresosMensuales", "puntajeBuro",
    "montoFinanciado", "plazoMeses", "tasaMensual", "cuotaInicial", "marcaMoto", "cilindraje", "canalVenta",
    "concesionario", "fechaSolicitud", "licenciaConduccion", "clienteNuevo",
)
# Spark SQL type names of the register columns that are not text.
REGISTER_TYPES = {
    "personasACargo": "int", "ingresosMensuales": "double", "puntajeBuro": "int", "montoFinanciado": "double",
    "plazoMeses": "int", "tasaMensual": "double", "cuotaInicial": "double", "cilindraje": "int",
    "fechaSolicitud": "timestamp_ntz", "licenciaConduccion": "boolean", "clienteNuevo": "boolean",
}
LEDGER_TYPES = {"row_seq": "bigint", "numeroCuota": "int"}
REGISTER_TEXT_COLUMNS = (
    "numeroCredito", "source_file", "nombreCliente", "fechaNacimiento", "genero", "estadoCivil", "nivelEducativo",
    "ocupacion", "tipoVivienda", "ciudad", "departamento", "marcaMoto", "canalVenta", "concesionario",
)
DATE_COLUMNS = ("fechaDesembolso", "fechaEsperadaPago", "fechaPagoRecibido", "fechaRegistro", "fechaTRansaccion")
AMOUNT_COLUMNS = ("cuotaEsperada", "totalTrans", "saldoCapitalActual", "totalDesembolso", "cobranzaTrans")


def _q(c: str) -> str:
    return '"' + c + '"'


def _coercion(by: str = "") -> str:
    parts = []
    for c in DATE_COLUMNS + AMOUNT_COLUMNS:
        parsed = _date(_q(c)) if c in DATE_COLUMNS else _amount(_q(c))
        sel = f"{by + ', ' if by else ''}'{c}' AS \"column\", count(*) FILTER (WHERE {_q(c)} IS NULL)::BIGINT AS n_null, " \
            f"count(*) FILTER (WHERE {_q(c)} IS NOT NULL AND {parsed} IS NULL)::BIGINT AS n_bad, " \
            f"count({parsed})::BIGINT AS n_valid FROM cuotas" + (f" GROUP BY {by}" if by else "")
        parts.append("SELECT " + sel)
    return "\nUNION ALL ".join(parts)


def _missing(table: str, cols) -> str:
    unions = "\n  UNION ALL ".join(f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_q(c)} IS NULL) AS n FROM {table}" for c in cols)
    return f"""WITH m AS (
  {unions}
), t AS (SELECT count(*) AS total FROM {table})
SELECT row_number() OVER (ORDER BY n DESC, "column")::INTEGER AS rank, "column", n::BIGINT AS n_missing, 100.0 * n / total AS pct_missing
FROM m, t WHERE n > 0"""


def _top(table: str, cols) -> str:
    unions = "\n  UNION ALL ".join(f"SELECT '{c}' AS \"column\", {_q(c)} AS value FROM {table}" for c in cols)
    return f"""WITH v AS (
  {unions}
), c AS (SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS rank FROM c)
SELECT "column", rank::INTEGER AS rank, value, n::BIGINT AS n FROM r WHERE rank <= 10"""


def _all_cols(cols) -> str:
    return ", ".join(_q(c) for c in cols)


_AGE = f"""ages AS (
  SELECT *, floor((epoch(TIMESTAMP '2025-07-01 00:00:00') - epoch({_date('fechaNacimiento')})) / 86400) / 365.25 AS frac
  FROM creditos
), med AS (SELECT quantile_cont(frac, 0.5) AS m FROM ages),
aged AS (SELECT ages.* EXCLUDE (frac), trunc(coalesce(frac, m))::BIGINT AS age FROM ages, med)"""

_SCORED = _scores() + ", " + _AGE + """, scored AS (
  SELECT aged.*, s.risk_score, s.late_payment_ratio, s.payment_coverage_ratio, s.outstanding_balance_ratio, s.collection_activity_count
  FROM aged JOIN scores s ON aged.numeroCredito = s.credito
)"""

# Ledger cells per date and amount column: null, unparseable, valid.
LEDGER_COERCION_REPORT_SQL = _coercion()
WORKBOOK_COERCION_REPORT_SQL = _coercion("source_file")

# Late lines and mean late ratio for grace periods 0..30 days.
GRACE_PERIOD_SENSITIVITY_SQL = f"""
WITH lines AS (
  SELECT credito, {_date('fechaEsperadaPago')} AS due, {_date('fechaPagoRecibido')} AS paid
  FROM cuotas WHERE categoriaProductoCrediticio = 'MOTOS'
), g AS (SELECT range::INTEGER AS grace_days FROM range(0, 31)),
per AS (
  SELECT grace_days, credito, count(*) FILTER (WHERE paid > due + to_days(grace_days)) AS late, count(due) AS n_due
  FROM lines, g GROUP BY grace_days, credito
)
SELECT grace_days, sum(late)::BIGINT AS late_rows, avg(CASE WHEN n_due = 0 THEN 0.0 ELSE late::DOUBLE / n_due END) AS mean_late_ratio
FROM per GROUP BY grace_days"""

LEDGER_MISSING_VALUES_SQL = _missing("cuotas", LEDGER_COLUMNS)
REGISTER_MISSING_VALUES_SQL = _missing("creditos", REGISTER_COLUMNS)
LEDGER_TOP_VALUES_SQL = _top("cuotas", LEDGER_TEXT_COLUMNS)
REGISTER_TOP_VALUES_SQL = _top("creditos", REGISTER_TEXT_COLUMNS)

LEDGER_DUPLICATE_ROWS_SQL = f"""
SELECT ((SELECT count(*) FROM cuotas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cuotas)))::BIGINT AS n_duplicates,
       ((SELECT count(*) FROM cuotas) - (SELECT count(*) FROM (SELECT DISTINCT {_all_cols(c for c in LEDGER_COLUMNS if c not in ('row_seq', 'source_file'))} FROM cuotas)))::BIGINT AS n_duplicates_content"""
REGISTER_DUPLICATE_ROWS_SQL = """
SELECT ((SELECT count(*) FROM creditos) - (SELECT count(*) FROM (SELECT DISTINCT * FROM creditos)))::BIGINT AS n_duplicates"""
REGISTER_DUPLICATE_KEYS_SQL = """
SELECT ((SELECT count(*) FROM creditos) - (SELECT count(*) FROM (SELECT DISTINCT numeroCredito FROM creditos)))::BIGINT AS n_duplicates"""
REGISTER_KEY_CONFLICTS_SQL = """
WITH v AS (SELECT *, count(*) AS c FROM creditos WHERE numeroCredito IS NOT NULL GROUP BY ALL)
SELECT numeroCredito, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions, count(DISTINCT source_file)::BIGINT AS n_files
FROM v GROUP BY numeroCredito HAVING count(*) >= 2"""

REGISTER_AGES_SQL = "WITH " + _AGE + "\nSELECT numeroCredito, source_file, fechaNacimiento, age FROM aged"

SCORED_REGISTER_SQL = "WITH" + _SCORED + """
SELECT numeroCredito, source_file, age, risk_score, late_payment_ratio, payment_coverage_ratio,
       outstanding_balance_ratio, collection_activity_count FROM scored"""

UNMATCHED_SCORED_LOANS_SQL = "WITH" + _scores() + """
SELECT credito, risk_score FROM scores s
WHERE credito IS NULL OR NOT EXISTS (SELECT 1 FROM creditos c WHERE c.numeroCredito = s.credito)"""

UNSCORED_REGISTER_ROWS_SQL = "WITH" + _scores() + """
SELECT numeroCredito, source_file FROM creditos c
WHERE numeroCredito IS NULL OR NOT EXISTS (SELECT 1 FROM scores s WHERE s.credito = c.numeroCredito)"""

SCORE_HISTOGRAM_SQL = "WITH" + _scores() + """, r AS (
  SELECT CASE WHEN min(risk_score) = max(risk_score) THEN min(risk_score) - 0.5 ELSE min(risk_score) END AS lo,
         CASE WHEN min(risk_score) = max(risk_score) THEN max(risk_score) + 0.5 ELSE max(risk_score) END AS hi
  FROM scores
), e AS (SELECT range::INTEGER AS b, lo, hi, (hi - lo) / 20 AS step FROM r, range(1, 21)),
edges AS (SELECT b, (b - 1) * step + lo AS lower, CASE WHEN b = 20 THEN hi ELSE b * step + lo END AS upper FROM e)
SELECT b AS bin, lower, upper,
       (SELECT count(*) FROM scores WHERE risk_score >= lower AND (risk_score < upper OR (b = 20 AND risk_score <= upper)))::BIGINT AS n
FROM edges"""

OUTLIER_SUMMARY_SQL = "WITH" + _scores() + """, q AS (
  SELECT quantile_cont(risk_score, 0.25) AS q1, quantile_cont(risk_score, 0.75) AS q3 FROM scores
), o AS (
  SELECT risk_score, CASE WHEN risk_score < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
  FROM scores, q WHERE risk_score < q1 - 1.5 * (q3 - q1) OR risk_score > q3 + 1.5 * (q3 - q1)
)
SELECT side, count(*)::BIGINT AS n, avg(risk_score) AS mean, stddev_samp(risk_score) AS std, min(risk_score) AS min,
       quantile_cont(risk_score, 0.25) AS q1, quantile_cont(risk_score, 0.5) AS median, quantile_cont(risk_score, 0.75) AS q3,
       max(risk_score) AS max
FROM o GROUP BY side"""

SEGMENT_MEMBERS_SQL = "WITH" + _SCORED + """
SELECT numeroCredito, source_file, age, ocupacion, risk_score FROM scored
WHERE ocupacion IN ('DOMICILIARIO', 'MOTOTAXISTA') AND age BETWEEN 18 AND 29"""

SEGMENT_PERFORMANCE_SQL = "WITH" + _SCORED + """, seg AS (
  SELECT * FROM scored WHERE ocupacion IN ('DOMICILIARIO', 'MOTOTAXISTA') AND age BETWEEN 18 AND 29
), a AS (
  SELECT count(*) AS n, avg(risk_score) AS s0, avg(late_payment_ratio) AS s1, avg(payment_coverage_ratio) AS s2,
         avg(outstanding_balance_ratio) AS s3, avg(collection_activity_count) AS s4 FROM seg
), o AS (
  SELECT avg(risk_score) AS o0, avg(late_payment_ratio) AS o1, avg(payment_coverage_ratio) AS o2,
         avg(outstanding_balance_ratio) AS o3, avg(collection_activity_count) AS o4 FROM scores
)
SELECT * FROM (
  SELECT 'risk_score' AS metric, s0 AS segment_avg, o0 AS overall_avg, n::BIGINT AS n_segment FROM a, o
  UNION ALL SELECT 'late_payment_ratio', s1, o1, n::BIGINT FROM a, o
  UNION ALL SELECT 'payment_coverage_ratio', s2, o2, n::BIGINT FROM a, o
  UNION ALL SELECT 'outstanding_balance_ratio', s3, o3, n::BIGINT FROM a, o
  UNION ALL SELECT 'collection_activity_count', s4, o4, n::BIGINT FROM a, o
) WHERE n_segment > 0"""

INGEST_REPORT_SQL = f"""
WITH l AS (
  SELECT source_file, count(*) AS ledger_rows,
         count(*) FILTER (WHERE categoriaProductoCrediticio = 'MOTOS') AS motos_rows,
         count(DISTINCT CASE WHEN categoriaProductoCrediticio = 'MOTOS' THEN coalesce(credito, '\x00null') END) AS loans_scored
  FROM cuotas GROUP BY source_file
), r AS (
  SELECT source_file, count(*) AS register_rows, count({_date('fechaNacimiento')}) AS birth_dates_valid
  FROM creditos GROUP BY source_file
), j AS (
  SELECT c.source_file, list_contains(c.hojas, 'ListadoCreditos') AS has_reg,
         coalesce(ledger_rows, 0) AS ledger_rows, coalesce(motos_rows, 0) AS motos_rows, coalesce(loans_scored, 0) AS loans_scored,
         CASE WHEN list_contains(c.hojas, 'ListadoCreditos') THEN coalesce(register_rows, 0) ELSE 0 END AS register_rows,
         CASE WHEN list_contains(c.hojas, 'ListadoCreditos') THEN coalesce(birth_dates_valid, 0) ELSE 0 END AS birth_dates_valid
  FROM cargas c LEFT JOIN l ON c.source_file = l.source_file LEFT JOIN r ON c.source_file = r.source_file
), u AS (
  SELECT source_file, 'ledger_rows' AS "check", ledger_rows AS n FROM j
  UNION ALL SELECT source_file, 'motos_rows', motos_rows FROM j
  UNION ALL SELECT source_file, 'loans_scored', loans_scored FROM j
  UNION ALL SELECT source_file, 'register_rows', register_rows FROM j
  UNION ALL SELECT source_file, 'birth_dates_valid', birth_dates_valid FROM j
)
SELECT source_file, "check", CASE WHEN n > 0 THEN 'ok' ELSE 'fail' END AS status, n::BIGINT AS n FROM u"""

INCREMENTAL_RISK_SCORES_SQL = RISK_SCORES_SQL.replace(
    "FROM cuotas WHERE categoriaProductoCrediticio = 'MOTOS'",
    "FROM cuotas WHERE categoriaProductoCrediticio = 'MOTOS' AND source_file IN (SELECT source_file FROM cargas)",
)

DESCRIBE_REGISTER_NUMERIC_SQL = "WITH " + _AGE + ", long AS (\n  " + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {_q(c)}::DOUBLE AS v FROM aged"
    for c in ("personasACargo", "ingresosMensuales", "puntajeBuro", "montoFinanciado", "plazoMeses", "tasaMensual", "cuotaInicial", "cilindraje", "age")
) + """
)
SELECT "column", count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long GROUP BY 1"""


NUMERIC_FEATURES = (
    "personasACargo", "ingresosMensuales", "puntajeBuro", "montoFinanciado", "plazoMeses", "tasaMensual",
    "cuotaInicial", "cilindraje", "licenciaConduccion", "clienteNuevo", "age",
)
BOOLEAN_FEATURES = ("licenciaConduccion", "clienteNuevo")
TEXT_FEATURES = (
    "genero", "estadoCivil", "nivelEducativo", "ocupacion", "tipoVivienda", "ciudad", "departamento",
    "marcaMoto", "canalVenta", "concesionario",
)


def _num_value(c: str) -> str:
    return f"{_q(c)}::INTEGER::DOUBLE" if c in BOOLEAN_FEATURES else f"{_q(c)}::DOUBLE"


_FEATURES = _SCORED + """, num_long AS (
  """ + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS feature, {_num_value(c)} AS v, {'TRUE' if c in BOOLEAN_FEATURES else 'FALSE'} AS is_bool, numeroCredito, "
    "risk_score, late_payment_ratio, payment_coverage_ratio, outstanding_balance_ratio, collection_activity_count FROM scored"
    for c in NUMERIC_FEATURES
) + """
), text_long AS (
  """ + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS feature, {_q(c)} AS t, numeroCredito, "
    "risk_score, late_payment_ratio, payment_coverage_ratio, outstanding_balance_ratio, collection_activity_count FROM scored"
    for c in TEXT_FEATURES
) + """
), medians AS (SELECT feature, quantile_cont(v, 0.5) AS fill FROM num_long GROUP BY feature),
mode_counts AS (
  SELECT feature, t, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, t) AS rn
  FROM text_long WHERE t IS NOT NULL GROUP BY feature, t
), text_features AS (SELECT DISTINCT feature FROM text_long),
modes AS (
  SELECT f.feature, coalesce(m.t, 'Unknown') AS fill FROM text_features f LEFT JOIN mode_counts m ON f.feature = m.feature AND m.rn = 1
), num_filled AS (
  SELECT n.*, coalesce(v, fill) AS fv,
         CASE WHEN is_bool AND coalesce(v, fill) = 1 THEN 'true' WHEN is_bool AND coalesce(v, fill) = 0 THEN 'false'
              WHEN coalesce(v, fill) = floor(coalesce(v, fill)) THEN coalesce(v, fill)::BIGINT::VARCHAR
              ELSE coalesce(v, fill)::VARCHAR END AS level
  FROM num_long n JOIN medians USING (feature)
), text_filled AS (
  SELECT t.*, coalesce(t.t, fill) AS level FROM text_long t JOIN modes USING (feature)
), filled AS (
  SELECT feature, 'numeric' AS kind, level, fv, numeroCredito, risk_score, late_payment_ratio, payment_coverage_ratio,
         outstanding_balance_ratio, collection_activity_count FROM num_filled
  UNION ALL
  SELECT feature, 'text', level, NULL, numeroCredito, risk_score, late_payment_ratio, payment_coverage_ratio,
         outstanding_balance_ratio, collection_activity_count FROM text_filled
), kinds AS (
  SELECT feature, kind, count(DISTINCT coalesce(fv::VARCHAR, level))::BIGINT AS n_distinct,
         kind = 'text' OR count(DISTINCT coalesce(fv::VARCHAR, level)) < 20 AS is_discrete
  FROM filled WHERE fv IS NOT NULL OR kind = 'text' GROUP BY feature, kind
), tested AS (SELECT feature FROM kinds WHERE is_discrete AND n_distinct BETWEEN 2 AND 50),
edges AS (
  SELECT quantile_cont(risk_score, 0.0) AS e0, quantile_cont(risk_score, 1.0 / 3) AS e1,
         quantile_cont(risk_score, 2.0 / 3) AS e2, quantile_cont(risk_score, 1.0) AS e3 FROM scored
), kept AS (
  SELECT list_filter([e0, CASE WHEN e1 - e0 > 1e-8 THEN e1 END, CASE WHEN e2 - e1 > 1e-8 THEN e2 END,
                      CASE WHEN e3 - e2 > 1e-8 THEN e3 END], lambda x: x IS NOT NULL) AS k FROM edges
), interior AS (SELECT k[2:len(k) - 1] AS inner_edges FROM kept),
binned AS (
  SELECT filled.*, len(list_filter(inner_edges, lambda e: e <= risk_score))::INTEGER AS score_bin FROM filled, interior
)"""

IMPUTATION_VALUES_SQL = "WITH" + _FEATURES + """
SELECT feature, 'numeric' AS kind, fill AS fill_numeric, NULL::VARCHAR AS fill_text FROM medians
UNION ALL SELECT feature, 'text', NULL::DOUBLE, fill FROM modes"""

FEATURE_KINDS_SQL = "WITH" + _FEATURES + """
SELECT f.feature, f.kind, coalesce(k.n_distinct, 0)::BIGINT AS n_distinct, coalesce(k.is_discrete, TRUE) AS is_discrete
FROM (SELECT DISTINCT feature, kind FROM filled) f LEFT JOIN kinds k USING (feature, kind)"""

SCORE_QUANTILE_BINS_SQL = "WITH" + _FEATURES + """
SELECT DISTINCT numeroCredito AS credito, risk_score, len(list_filter(inner_edges, lambda e: e <= risk_score))::INTEGER AS score_bin
FROM scored, interior"""

CORRELATION_RANKING_SQL = "WITH" + _FEATURES + """, r AS (
  SELECT feature, covar_samp(fv, risk_score) / (stddev_samp(fv) * stddev_samp(risk_score)) AS pearson
  FROM num_filled GROUP BY feature HAVING stddev_samp(fv) > 0 AND stddev_samp(risk_score) > 0
)
SELECT row_number() OVER (ORDER BY abs(pearson) DESC, feature)::INTEGER AS rank, feature, pearson FROM r"""

LEVEL_SCORE_MEANS_SQL = "WITH" + _FEATURES + """
SELECT feature, level, count(*)::BIGINT AS n, avg(risk_score) AS mean_risk_score, avg(late_payment_ratio) AS mean_late_payment_ratio,
       avg(payment_coverage_ratio) AS mean_payment_coverage_ratio, avg(outstanding_balance_ratio) AS mean_outstanding_balance_ratio,
       avg(collection_activity_count) AS mean_collection_activity_count
FROM filled WHERE feature IN (SELECT feature FROM kinds WHERE is_discrete) GROUP BY feature, level"""

CONTINGENCY_TABLE_SQL = "WITH" + _FEATURES + """, c AS (
  SELECT feature, level, score_bin, count(*) AS n FROM binned WHERE feature IN (SELECT feature FROM tested) GROUP BY ALL
), levels AS (SELECT DISTINCT feature, level FROM c), bins AS (SELECT DISTINCT score_bin FROM c)
SELECT l.feature, l.level, b.score_bin, coalesce(c.n, 0)::BIGINT AS n
FROM levels l CROSS JOIN bins b LEFT JOIN c ON c.feature = l.feature AND c.level = l.level AND c.score_bin = b.score_bin"""

GROUPED_BOX_STATS_SQL = "WITH" + _FEATURES + """, q AS (
  SELECT feature, level, count(*) AS n, quantile_cont(risk_score, 0.25) AS q1, quantile_cont(risk_score, 0.5) AS median,
         quantile_cont(risk_score, 0.75) AS q3
  FROM filled WHERE feature IN (SELECT feature FROM tested) GROUP BY feature, level
), w AS (
  SELECT q.feature, q.level, q.n, q.q1, q.median, q.q3,
         min(f.risk_score) FILTER (WHERE f.risk_score >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
         max(f.risk_score) FILTER (WHERE f.risk_score <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
         count(*) FILTER (WHERE f.risk_score < q.q1 - 1.5 * (q.q3 - q.q1) OR f.risk_score > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_fliers
  FROM q JOIN filled f ON f.feature = q.feature AND f.level = q.level
  GROUP BY q.feature, q.level, q.n, q.q1, q.median, q.q3
)
SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY median, level)::INTEGER AS position, n::BIGINT AS n,
       q1, median, q3, whisker_low, whisker_high, n_fliers::BIGINT AS n_fliers FROM w"""

ORDINAL_CODES_SQL = "WITH" + _FEATURES + """
SELECT feature, level, (row_number() OVER (PARTITION BY feature ORDER BY level) - 1)::INTEGER AS code
FROM (SELECT DISTINCT feature, level FROM text_filled)"""

MI_DISCRETE_SQL = "WITH" + _FEATURES + """, raw_distinct AS (
  SELECT feature, count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS nd FROM num_long GROUP BY feature
), discrete AS (
  SELECT feature FROM raw_distinct WHERE nd < 20 UNION ALL SELECT DISTINCT feature FROM text_long
), j AS (
  SELECT feature, level, score_bin, count(*) AS nxy FROM binned
  WHERE feature IN (SELECT feature FROM discrete) AND (fv IS NOT NULL OR kind = 'text') GROUP BY ALL
), m AS (
  SELECT j.*, sum(nxy) OVER (PARTITION BY feature, level) AS nx, sum(nxy) OVER (PARTITION BY feature, score_bin) AS ny,
         sum(nxy) OVER (PARTITION BY feature) AS n FROM j
)
SELECT feature, greatest(sum(nxy / n * ln(nxy * n / (nx * ny))), 0.0) AS mi FROM m GROUP BY feature"""

SCORE_SCENARIOS_SQL = """
WITH lines AS (
  SELECT credito, row_seq,
         """ + _date("fechaEsperadaPago") + """ AS due, """ + _date("fechaPagoRecibido") + """ AS paid,
         """ + _amount("cuotaEsperada") + """ AS amount_due, """ + _amount("totalTrans") + """ AS amount_paid,
         """ + _amount("saldoCapitalActual") + """ AS balance, """ + _amount("totalDesembolso") + """ AS principal,
         """ + _amount("cobranzaTrans") + """ AS collection
  FROM cuotas WHERE categoriaProductoCrediticio = 'MOTOS'
), state AS (
  SELECT e.escenario_id, credito, count(due) AS n_due,
         count(*) FILTER (WHERE paid > due + to_days(e.diasGracia)) AS n_late,
         sum(coalesce(amount_paid, 0)) AS sum_paid, sum(coalesce(amount_due, 0)) AS sum_due,
         arg_max(balance, row_seq) FILTER (WHERE balance IS NOT NULL) AS last_balance,
         arg_min(principal, row_seq) FILTER (WHERE principal IS NOT NULL) AS first_principal,
         count(*) FILTER (WHERE collection > 0) AS n_collection
  FROM lines, escenarios e GROUP BY e.escenario_id, credito
), c AS (
  SELECT escenario_id, credito,
         CASE WHEN n_due = 0 THEN 0.0 ELSE n_late::DOUBLE / n_due END AS l,
         CASE WHEN sum_due = 0 THEN 1.0 ELSE sum_paid / sum_due END AS cv,
         CASE WHEN last_balance IS NULL OR first_principal IS NULL OR first_principal = 0 THEN 0.0 ELSE last_balance / first_principal END AS b,
         n_collection::DOUBLE AS k
  FROM state
), mm AS (
  SELECT escenario_id, min(l) l0, max(l) l1, min(cv) c0, max(cv) c1, min(b) b0, max(b) b1, min(k) k0, max(k) k1 FROM c GROUP BY escenario_id
), scen_scores AS (
  SELECT c.escenario_id, credito,
         e.pesoMora * (CASE WHEN l1 > l0 THEN (l - l0) / (l1 - l0) ELSE 0 END)
       + e.pesoCobertura * (1 - CASE WHEN c1 > c0 THEN (cv - c0) / (c1 - c0) ELSE 0 END)
       + e.pesoSaldo * (CASE WHEN b1 > b0 THEN (b - b0) / (b1 - b0) ELSE 0 END)
       + e.pesoCobranza * (CASE WHEN k1 > k0 THEN (k - k0) / (k1 - k0) ELSE 0 END) AS risk_score,
         l AS late_payment_ratio
  FROM c JOIN mm USING (escenario_id) JOIN escenarios e USING (escenario_id)
)"""

SCORE_SCENARIOS_ONLY_SQL = SCORE_SCENARIOS_SQL + "\nSELECT escenario_id, credito, risk_score, late_payment_ratio FROM scen_scores"

SCENARIO_SUMMARY_SQL = SCORE_SCENARIOS_SQL + """, q AS (
  SELECT escenario_id, count(*) AS n_loans, avg(risk_score) AS mean, min(risk_score) AS min, max(risk_score) AS max,
         quantile_cont(risk_score, 0.25) AS q1, quantile_cont(risk_score, 0.75) AS q3
  FROM scen_scores GROUP BY escenario_id
)
SELECT q.escenario_id, n_loans::BIGINT AS n_loans, mean, min, max,
       count(*) FILTER (WHERE risk_score < q1 - 1.5 * (q3 - q1))::BIGINT AS n_low,
       count(*) FILTER (WHERE risk_score > q3 + 1.5 * (q3 - q1))::BIGINT AS n_high
FROM q JOIN scen_scores s USING (escenario_id) GROUP BY ALL"""


def _profile(table: str, cols, types, extra_from: str = "") -> str:
    src = extra_from or table
    unions = "\n  UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", '{types.get(c, 'string')}' AS type, count(DISTINCT {_q(c)})::BIGINT AS n_distinct, "
        f"count(*) FILTER (WHERE {_q(c)} IS NULL)::BIGINT AS n_missing, 100.0 * count(*) FILTER (WHERE {_q(c)} IS NULL) / count(*) AS pct_missing FROM {src}"
        for c in cols
    )
    return unions


LEDGER_COLUMN_PROFILE_SQL = _profile("cuotas", LEDGER_COLUMNS, LEDGER_TYPES)
REGISTER_COLUMN_PROFILE_SQL = "WITH " + _AGE + "\n" + _profile("aged", REGISTER_COLUMNS + ("age",), {**REGISTER_TYPES, "age": "bigint"}, "aged")

REGISTER_OVERVIEW_SQL = "\nUNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS \"column\", '{REGISTER_TYPES.get(c, 'string')}' AS type, "
    f"(SELECT count(*) FROM creditos)::BIGINT AS n_rows, {len(REGISTER_COLUMNS)}::INTEGER AS n_columns"
    for i, c in enumerate(REGISTER_COLUMNS)
)

_DETAILS = """
SELECT side, c.numeroCredito, c.source_file, c.nombreCliente, s.risk_score, s.late_payment_ratio, s.payment_coverage_ratio,
       s.outstanding_balance_ratio, s.collection_activity_count
FROM o JOIN scores s ON o.credito = s.credito JOIN creditos c ON c.numeroCredito = s.credito"""

OUTLIER_DETAILS_EXPORT_SQL = "WITH" + _scores() + """, q AS (
  SELECT quantile_cont(risk_score, 0.25) AS q1, quantile_cont(risk_score, 0.75) AS q3 FROM scores
), o AS (
  SELECT credito, CASE WHEN risk_score < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
  FROM scores, q WHERE risk_score < q1 - 1.5 * (q3 - q1) OR risk_score > q3 + 1.5 * (q3 - q1)
)""" + _DETAILS

OUTLIER_DETAILS_ZSCORE_SQL = "WITH" + _scores() + """, m AS (
  SELECT avg(risk_score) AS mu, stddev_samp(risk_score) AS sd FROM scores
), o AS (
  SELECT credito, CASE WHEN risk_score < mu - 3 * sd THEN 'low' ELSE 'high' END AS side
  FROM scores, m WHERE sd > 0 AND (risk_score < mu - 3 * sd OR risk_score > mu + 3 * sd)
)""" + _DETAILS

SCORE_DENSITY_SQL = "WITH" + _scores() + """, st AS (
  SELECT count(*) AS n, stddev_samp(risk_score) AS sd, min(risk_score) AS mn, max(risk_score) AS mx FROM scores
), g AS (
  SELECT range::INTEGER AS point, mn + range * (mx - mn) / 199 AS x, sd * pow(n, -0.2) AS h, n FROM st, range(0, 200) WHERE sd > 0
)
SELECT point, x, sum(exp(-0.5 * ((x - risk_score) / h) * ((x - risk_score) / h))) / sqrt(2 * pi()) / (n * h) AS density
FROM g, scores GROUP BY point, x, h, n"""

INSIGHT_FEATURE_MATRIX_SQL = "WITH" + _FEATURES + """
SELECT numeroCredito, feature, fv AS value_num, NULL::VARCHAR AS value_text, risk_score FROM num_filled
UNION ALL SELECT numeroCredito, feature, NULL::DOUBLE, level, risk_score FROM text_filled"""

LINEAR_TREND_SQL = CORRELATION_RANKING_SQL.replace(
    "SELECT row_number() OVER (ORDER BY abs(pearson) DESC, feature)::INTEGER AS rank, feature, pearson FROM r",
    """, fit AS (
  SELECT feature, regr_slope(risk_score, fv) AS slope, regr_intercept(risk_score, fv) AS intercept, regr_count(risk_score, fv) AS n,
         regr_avgx(risk_score, fv) AS mx, regr_sxx(risk_score, fv) AS sxx, regr_syy(risk_score, fv) AS syy, regr_sxy(risk_score, fv) AS sxy,
         min(fv) AS lo, max(fv) AS hi
  FROM num_filled WHERE feature IN (SELECT feature FROM r) GROUP BY feature
), g AS (
  SELECT fit.*, range::INTEGER AS point, lo + range * (hi - lo) / 99.0 AS x FROM fit, range(0, 100)
), b AS (
  SELECT *, intercept + slope * x AS fit_y,
         1.96 * sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) * sqrt(1.0 / n + (x - mx) * (x - mx) / sxx) AS half FROM g
)
SELECT feature, point, x, slope, intercept, fit_y AS fit, fit_y - half AS ci_low, fit_y + half AS ci_high FROM b""",
)

CRAMERS_V_SQL = CONTINGENCY_TABLE_SQL.replace(
    "SELECT l.feature, l.level, b.score_bin, coalesce(c.n, 0)::BIGINT AS n\nFROM levels l CROSS JOIN bins b LEFT JOIN c ON c.feature = l.feature AND c.level = l.level AND c.score_bin = b.score_bin",
    """, t AS (
  SELECT l.feature, l.level, b.score_bin, coalesce(c.n, 0) AS n
  FROM levels l CROSS JOIN bins b LEFT JOIN c ON c.feature = l.feature AND c.level = l.level AND c.score_bin = b.score_bin
), e AS (
  SELECT t.*, sum(n) OVER (PARTITION BY feature, level) AS rt, sum(n) OVER (PARTITION BY feature, score_bin) AS ct,
         sum(n) OVER (PARTITION BY feature) AS tot FROM t
), sh AS (SELECT feature, count(DISTINCT level) AS r, count(DISTINCT score_bin) AS k, max(tot) AS n FROM e GROUP BY feature),
x AS (
  SELECT e.feature, sum(pow(CASE WHEN (sh.r - 1) * (sh.k - 1) = 1 THEN greatest(abs(e.n - rt * ct / tot) - 0.5, 0)
                                  ELSE abs(e.n - rt * ct / tot) END, 2) / (rt * ct / tot)) AS chi2
  FROM e JOIN sh USING (feature) GROUP BY e.feature
), v AS (
  SELECT x.feature, sh.r, sh.k, sh.n, greatest(0, chi2 / sh.n - (sh.r - 1) * (sh.k - 1) / (sh.n - 1)) AS phi2,
         sh.r - (sh.r - 1) * (sh.r - 1) / (sh.n - 1) AS r2, sh.k - (sh.k - 1) * (sh.k - 1) / (sh.n - 1) AS k2
  FROM x JOIN sh USING (feature) WHERE sh.r >= 2 AND sh.k >= 2
)
SELECT feature, CASE WHEN n = 0 OR r = 1 OR k = 1 OR r2 < 1 OR k2 < 1 THEN 0.0 WHEN least(r2 - 1, k2 - 1) = 0 THEN NULL
                     ELSE sqrt(phi2 / least(r2 - 1, k2 - 1)) END AS cramers_v FROM v""",
)

SEGMENT_VARIABLES_SQL = "WITH" + _SCORED + ", nd AS (\n  " + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS variable, {i} AS o, {'0' if c in REGISTER_TYPES else '-1'} AS needs, count(DISTINCT {_q(c)}) AS n FROM scored"
    for i, c in enumerate(REGISTER_COLUMNS) if c != "numeroCredito"
) + """
), kept AS (
  SELECT 'age' AS variable, -1 AS o, 'range' AS kind
  UNION ALL SELECT variable, o, 'levels' FROM nd WHERE needs = -1 OR n < 20
)
SELECT row_number() OVER (ORDER BY o)::INTEGER AS position, variable, kind FROM kept"""


def _level_sql(c: str) -> str:
    t = REGISTER_TYPES.get(c, "string")
    if t == "boolean":
        return f"CASE WHEN {_q(c)} THEN 'true' WHEN NOT {_q(c)} THEN 'false' END"
    if t == "double":
        return f"CASE WHEN {_q(c)} = floor({_q(c)}) THEN {_q(c)}::BIGINT::VARCHAR ELSE {_q(c)}::VARCHAR END"
    if t == "timestamp_ntz":
        return f"strftime({_q(c)}, '%Y-%m-%d %H:%M:%S')"
    return f"{_q(c)}::VARCHAR"


SEGMENT_DOMAINS_SQL = SEGMENT_VARIABLES_SQL.replace(
    "SELECT row_number() OVER (ORDER BY o)::INTEGER AS position, variable, kind FROM kept",
    """, lv AS (
  """ + "\n  UNION ALL ".join(f"SELECT DISTINCT '{c}' AS variable, {_level_sql(c)} AS level FROM scored" for c in REGISTER_COLUMNS if c != "numeroCredito") + """
)
SELECT variable, level, row_number() OVER (PARTITION BY variable ORDER BY level)::INTEGER AS position, NULL::BIGINT AS min, NULL::BIGINT AS max
FROM lv WHERE level IS NOT NULL AND variable IN (SELECT variable FROM kept)
UNION ALL SELECT 'age', NULL, NULL, min(age)::BIGINT, max(age)::BIGINT FROM scored""",
)


CHECK_REQUIRED_COLUMNS_SQL = """
SELECT name AS "column", name IN (SELECT column_name FROM (DESCRIBE cuotas)) AS present
FROM (VALUES ('fechaDesembolso'), ('fechaEsperadaPago'), ('fechaPagoRecibido'), ('fechaRegistro'), ('fechaTRansaccion'), ('credito'), ('reglaCobranza'), ('cuotaEsperada'), ('totalTrans'), ('saldoCapitalActual'), ('totalDesembolso'), ('cobranzaTrans'), ('categoriaProductoCrediticio')) t(name)"""

COERCE_LEDGER_SQL = "SELECT " + ", ".join(
    (_date(_q(c)) + " AS " + _q(c)) if c in DATE_COLUMNS else (_amount(_q(c)) + " AS " + _q(c)) if c in AMOUNT_COLUMNS else _q(c)
    for c in LEDGER_COLUMNS
) + " FROM cuotas"

MI_FEATURE_MATRIX_SQL = "WITH" + _FEATURES + """, raw_distinct AS (
  SELECT feature, count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS nd FROM num_long GROUP BY feature
), codes AS (
  SELECT feature, level, (row_number() OVER (PARTITION BY feature ORDER BY level) - 1)::DOUBLE AS code
  FROM (SELECT DISTINCT feature, level FROM text_filled)
)
SELECT numeroCredito, n.feature, fv AS value, nd < 20 AS is_discrete, risk_score
FROM num_filled n JOIN raw_distinct USING (feature)
UNION ALL
SELECT numeroCredito, t.feature, code, TRUE, risk_score FROM text_filled t JOIN codes c ON c.feature = t.feature AND c.level = t.level"""


# Query name → reference SQL.
ORACLE_SQL = {
    "risk_components": RISK_COMPONENTS_SQL,
    "risk_scores": RISK_SCORES_SQL,
    "scaled_components": SCALED_COMPONENTS_SQL,
    "instalment_flags": INSTALMENT_FLAGS_SQL,
    "describe_scores": DESCRIBE_SCORES_SQL,
    "score_outliers_iqr": SCORE_OUTLIERS_IQR_SQL,
    "score_outliers_zscore": SCORE_OUTLIERS_ZSCORE_SQL,
    "score_box_stats": SCORE_BOX_STATS_SQL,
    "risk_scores_per_workbook": RISK_SCORES_PER_WORKBOOK_SQL,
    "streaming_risk_components": RISK_COMPONENTS_SQL,
    "streaming_risk_scores": RISK_SCORES_SQL,
    "incremental_risk_scores": INCREMENTAL_RISK_SCORES_SQL,
    "ledger_coercion_report": LEDGER_COERCION_REPORT_SQL,
    "workbook_coercion_report": WORKBOOK_COERCION_REPORT_SQL,
    "grace_period_sensitivity": GRACE_PERIOD_SENSITIVITY_SQL,
    "ledger_missing_values": LEDGER_MISSING_VALUES_SQL,
    "register_missing_values": REGISTER_MISSING_VALUES_SQL,
    "ledger_top_values": LEDGER_TOP_VALUES_SQL,
    "register_top_values": REGISTER_TOP_VALUES_SQL,
    "ledger_duplicate_rows": LEDGER_DUPLICATE_ROWS_SQL,
    "register_duplicate_rows": REGISTER_DUPLICATE_ROWS_SQL,
    "register_duplicate_keys": REGISTER_DUPLICATE_KEYS_SQL,
    "register_key_conflicts": REGISTER_KEY_CONFLICTS_SQL,
    "register_ages": REGISTER_AGES_SQL,
    "scored_register": SCORED_REGISTER_SQL,
    "unmatched_scored_loans": UNMATCHED_SCORED_LOANS_SQL,
    "unscored_register_rows": UNSCORED_REGISTER_ROWS_SQL,
    "score_histogram": SCORE_HISTOGRAM_SQL,
    "outlier_summary": OUTLIER_SUMMARY_SQL,
    "segment_members": SEGMENT_MEMBERS_SQL,
    "segment_performance": SEGMENT_PERFORMANCE_SQL,
    "ingest_report": INGEST_REPORT_SQL,
    "describe_register_numeric": DESCRIBE_REGISTER_NUMERIC_SQL,
    "imputation_values": IMPUTATION_VALUES_SQL,
    "feature_kinds": FEATURE_KINDS_SQL,
    "score_quantile_bins": SCORE_QUANTILE_BINS_SQL,
    "correlation_ranking": CORRELATION_RANKING_SQL,
    "level_score_means": LEVEL_SCORE_MEANS_SQL,
    "contingency_table": CONTINGENCY_TABLE_SQL,
    "grouped_box_stats": GROUPED_BOX_STATS_SQL,
    "ordinal_codes": ORDINAL_CODES_SQL,
    "score_scenarios": SCORE_SCENARIOS_ONLY_SQL,
    "scenario_summary": SCENARIO_SUMMARY_SQL,
    "ledger_column_profile": LEDGER_COLUMN_PROFILE_SQL,
    "register_column_profile": REGISTER_COLUMN_PROFILE_SQL,
    "register_overview": REGISTER_OVERVIEW_SQL,
    "outlier_details_export": OUTLIER_DETAILS_EXPORT_SQL,
    "outlier_details_zscore": OUTLIER_DETAILS_ZSCORE_SQL,
    "score_density": SCORE_DENSITY_SQL,
    "insight_feature_matrix": INSIGHT_FEATURE_MATRIX_SQL,
    "linear_trend": LINEAR_TREND_SQL,
    "cramers_v": CRAMERS_V_SQL,
    "segment_variables": SEGMENT_VARIABLES_SQL,
    "segment_domains": SEGMENT_DOMAINS_SQL,
    "check_required_columns": CHECK_REQUIRED_COLUMNS_SQL,
    "coerce_ledger": COERCE_LEDGER_SQL,
}
