SELECT wallet, program, txid, amount, usual::DOUBLE AS median, amount::DOUBLE / usual AS ratio, payouts,
       if(amount > usual, 'high', 'low') AS direction
FROM payouts JOIN (
    SELECT wallet, program, count(*) AS payouts, list(amount ORDER BY amount) AS amounts,
           (amounts[(count(*) + 1) // 2] + amounts[count(*) // 2 + 1]) * 0.5 AS usual
    FROM payouts GROUP BY wallet, program HAVING count(*) >= 5
) USING (wallet, program)
WHERE amount > 10 * usual OR 10 * amount < usual
