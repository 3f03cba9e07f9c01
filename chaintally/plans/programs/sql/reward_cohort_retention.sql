WITH members AS (SELECT program, wallet, min(month) AS cohort FROM participation GROUP BY ALL)
SELECT m.program, cohort, date_diff('month', strptime(cohort, '%Y-%m'), first_day)::INT AS months_after,
       count(DISTINCT m.wallet) AS cohort_size, count(DISTINCT p.wallet) AS active,
       count(DISTINCT p.wallet) / count(DISTINCT m.wallet) AS retention
FROM members m JOIN calendar c ON c.month >= cohort
LEFT JOIN participation p ON p.program = m.program AND p.wallet = m.wallet AND p.month = c.month
GROUP BY ALL
