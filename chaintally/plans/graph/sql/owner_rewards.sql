SELECT owner, program, count(DISTINCT wallet) AS wallets, count(*) AS payouts, sum(amount) AS total,
       max(paid_that_month) AS peak_wallets
FROM (
    SELECT *, count(DISTINCT wallet) OVER (PARTITION BY owner, program, month) AS paid_that_month
    FROM payouts JOIN owners ON address = wallet
)
GROUP BY owner, program
