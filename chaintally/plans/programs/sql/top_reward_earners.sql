WITH earned AS (
    SELECT p.program, wallet, count(*) AS payouts, sum(amount) AS total,
           sum(amount)::DOUBLE / sum(sum(amount)) OVER (PARTITION BY p.program) AS share
    FROM payouts p ANTI JOIN program_addresses a ON a.program = p.program AND address = wallet
    GROUP BY p.program, wallet
)
SELECT program, row_number() OVER best_first::INT AS position, wallet, payouts, total, share,
       sum(share) OVER best_first AS running_share
FROM earned WINDOW best_first AS (PARTITION BY program ORDER BY total DESC, wallet)
QUALIFY position <= 20
