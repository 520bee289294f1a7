"""Result SQL (DuckDB dialect) for the loan jobs, used by the tests as an independent check."""

ROWS_CTE = """
rows AS (SELECT DISTINCT * FROM loan_schedule)"""

BASE_CUMULATIVE_CTE = ROWS_CTE + """,
base AS (
  SELECT * FROM rows WHERE sheet = 'General'
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY number) <= 1000
),
cum AS (
  SELECT loan_id, number, month, payment_amount, principal_payment, interest_payment, balance,
    sum(interest_payment) OVER (PARTITION BY loan_id ORDER BY number
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(28,2) AS interest_total,
    sum(principal_payment) OVER (PARTITION BY loan_id ORDER BY number
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(28,2) AS principal_total
  FROM base
)"""

LOAN_CUMULATIVE_SQL = "WITH " + BASE_CUMULATIVE_CTE + " SELECT * FROM cum"

LOAN_SERIES_LONG_SQL = "WITH " + BASE_CUMULATIVE_CTE + """
SELECT loan_id, number, 'interest_total' AS metric, interest_total AS value FROM cum
UNION ALL
SELECT loan_id, number, 'principal_total', principal_total FROM cum"""

LOAN_CUMULATIVE_KEEP_NULLS_SQL = "WITH " + ROWS_CTE + """
SELECT loan_id, number, month, payment_amount, principal_payment, interest_payment, balance,
  CASE WHEN interest_payment IS NOT NULL THEN sum(interest_payment) OVER w END::DECIMAL(28,2) AS interest_total,
  CASE WHEN principal_payment IS NOT NULL THEN sum(principal_payment) OVER w END::DECIMAL(28,2) AS principal_total
FROM rows WHERE sheet = 'General'
WINDOW w AS (PARTITION BY loan_id ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

LOAN_SCENARIOS_SQL = "WITH " + ROWS_CTE + """,
kept AS (SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY loan_id, sheet ORDER BY number) <= 10)
SELECT loan_id, number, month, payment_amount, principal_payment, interest_payment, balance,
  sheet AS scenario,
  sum(interest_payment) OVER w::DECIMAL(28,2) AS interest_total,
  sum(principal_payment) OVER w::DECIMAL(28,2) AS principal_total
FROM kept
WINDOW w AS (PARTITION BY loan_id, sheet ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

LOAN_SCHEDULE_STAGE_SQL = "WITH " + ROWS_CTE + """
SELECT loan_id, sheet AS scenario, number, month, payment_amount, principal_payment, interest_payment, balance
FROM rows"""

LOAN_SCENARIO_SUMMARY_SQL = "WITH " + ROWS_CTE + """,
per AS (
  SELECT loan_id, sheet AS scenario, count(*) AS payments, max(number) AS last_number,
    sum(interest_payment)::DECIMAL(28,2) AS total_interest,
    sum(principal_payment)::DECIMAL(28,2) AS total_principal,
    sum(payment_amount)::DECIMAL(28,2) AS total_paid, max(month) AS last_month
  FROM rows GROUP BY ALL
)
SELECT p.*, (b.total_interest - p.total_interest)::DECIMAL(29,2) AS interest_saved
FROM per p LEFT JOIN per b ON b.loan_id = p.loan_id AND b.scenario = 'General'"""

LOAN_PAYOFF_PERIOD_SQL = "WITH " + ROWS_CTE + """,
series AS (SELECT DISTINCT loan_id, sheet FROM rows),
first_zero AS (
  SELECT loan_id, sheet, min(number) AS payoff_number FROM rows WHERE balance <= 0 GROUP BY ALL
)
SELECT s.loan_id, s.sheet AS scenario, f.payoff_number::INTEGER AS payoff_number, r.month AS payoff_month
FROM series s
LEFT JOIN first_zero f ON f.loan_id = s.loan_id AND f.sheet = s.sheet
LEFT JOIN rows r ON r.loan_id = s.loan_id AND r.sheet = s.sheet AND r.number = f.payoff_number"""

PORTFOLIO_RUNNING_TOTAL_SQL = "WITH " + ROWS_CTE + """
SELECT loan_id, number, month,
  sum(principal_payment) OVER w::DECIMAL(28,2) AS principal_to_date,
  sum(interest_payment) OVER w::DECIMAL(28,2) AS interest_to_date
FROM rows WHERE sheet = 'General' AND month IS NOT NULL
WINDOW w AS (ORDER BY month, loan_id, number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

LOAN_SCHEDULE_CONSISTENCY_SQL = "WITH " + ROWS_CTE + """,
paired AS (
  SELECT r.*, p.balance AS prev_balance
  FROM rows r LEFT JOIN rows p ON p.loan_id = r.loan_id AND p.sheet = r.sheet AND p.number = r.number - 1
)
SELECT loan_id, sheet AS scenario, number, 'payment_split' AS failed_check,
       (principal_payment + interest_payment)::DECIMAL(28,2) AS expected, payment_amount AS actual
FROM paired
WHERE abs(payment_amount - (principal_payment + interest_payment)) > 0.01
UNION ALL
SELECT loan_id, sheet, number, 'balance_step', (prev_balance - principal_payment)::DECIMAL(28,2), balance
FROM paired
WHERE abs(balance - (prev_balance - principal_payment)) > 0.01"""

EXPAND_CTE = """
valid AS (SELECT * FROM loan_terms WHERE periods >= 1 AND payment IS NOT NULL),
rows AS (
  SELECT v.*, n.number FROM valid v, LATERAL (SELECT unnest(range(1, v.periods + 1)) AS number) n
)"""

LOAN_SCHEDULE_EXPAND_SQL = "WITH " + EXPAND_CTE + """
SELECT loan_id, scenario, number::INTEGER AS number, 'Month ' || number AS month_label, payment, principal, interest,
  (opening - number * principal)::DECIMAL(28,2) AS balance,
  round_even((number * principal)::DECIMAL(38,2), 0)::DOUBLE AS principal_total,
  round_even((number * interest)::DECIMAL(38,2), 0)::DOUBLE AS interest_total
FROM rows"""

LOAN_SCHEDULE_EXPAND_ACROSS_SQL = "WITH " + EXPAND_CTE + """
SELECT loan_id, scenario, number::INTEGER AS number, 'Month ' || number AS month_label, payment, principal, interest,
  (opening - number * principal)::DECIMAL(28,2) AS balance,
  round_even(sum(principal) OVER w::DECIMAL(38,2), 0)::DOUBLE AS principal_total,
  round_even(sum(interest) OVER w::DECIMAL(38,2), 0)::DOUBLE AS interest_total
FROM rows
WINDOW w AS (PARTITION BY loan_id ORDER BY scenario, number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

LOAN_TERMS_REJECTS_SQL = """
SELECT term_id, loan_id, scenario, CASE
    WHEN periods IS NULL THEN 'missing_periods'
    WHEN periods < 1 THEN 'bad_periods'
    WHEN payment IS NULL THEN 'missing_payment'
    WHEN opening IS NULL THEN 'missing_opening' END AS reason
FROM loan_terms
WHERE periods IS NULL OR periods < 1 OR payment IS NULL OR opening IS NULL"""

LOAN_SCHEDULE_VS_TERMS_SQL = """
WITH s AS (SELECT DISTINCT * FROM loan_schedule),
t AS (SELECT loan_id, sheet, unnest(generate_series(1, periods))::INT AS number, payment, principal, interest
      FROM loan_sheet_terms WHERE periods >= 1 AND payment IS NOT NULL),
j AS (SELECT loan_id, sheet, number, s.number AS sn, t.number AS tn, principal_payment, principal, interest_payment, interest,
        abs(payment_amount - payment) > 0.01 AS differs
      FROM s FULL JOIN t USING (loan_id, sheet, number))
SELECT loan_id, sheet AS scenario, count(sn) AS schedule_payments, count(tn) AS term_payments,
  sum(principal_payment) AS schedule_principal, sum(principal) AS term_principal,
  sum(principal_payment) - sum(principal) AS principal_gap,
  sum(interest_payment) AS schedule_interest, sum(interest) AS term_interest,
  sum(interest_payment) - sum(interest) AS interest_gap,
  count(*) FILTER (differs) AS differing_payments, min(number) FILTER (differs) AS first_difference
FROM j GROUP BY loan_id, sheet"""

# Amounts in cents as whole numbers: debt * rate / 12 has a remainder in 120,000ths, so halves are told apart exactly.
LOAN_AMORTIZATION_SQL = """
WITH RECURSIVE t AS (
  SELECT term_id, loan_id, scenario, periods, (payment * 100)::HUGEINT AS pay, (opening * 100)::HUGEINT AS debt,
         (rate * 10000)::HUGEINT AS rate
  FROM loan_terms WHERE periods >= 1 AND payment > 0 AND opening > 0 AND rate >= 0
),
m AS (
  SELECT *, 0 AS number, 0::HUGEINT AS interest, 0::HUGEINT AS principal, 0::HUGEINT AS total FROM t
  UNION ALL
  SELECT term_id, loan_id, scenario, periods, pay, debt - least(pay - i, debt), rate, number + 1, i, least(pay - i, debt), total + i
  FROM (SELECT *, least(pay, q + CASE WHEN 2 * r > 120000 OR (2 * r = 120000 AND q % 2 = 1) THEN 1 ELSE 0 END) AS i
        FROM (SELECT * EXCLUDE (interest, principal), debt * rate // 120000 AS q, debt * rate % 120000 AS r FROM m)
        WHERE debt > 0 AND number < periods)
)
SELECT term_id, loan_id, scenario, number, (interest + principal)::DECIMAL(38,2) / 100 AS payment, principal::DECIMAL(38,2) / 100,
       interest::DECIMAL(38,2) / 100, debt::DECIMAL(38,2) / 100 AS balance, total::DECIMAL(38,2) / 100 AS interest_total
FROM m WHERE number > 0"""
