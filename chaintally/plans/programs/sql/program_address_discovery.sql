WITH batches AS (
    SELECT funder, tx_id, month, day(tx_time) AS day
    FROM (SELECT tx_id, any_value(address) AS funder FROM spent_outputs
          GROUP BY tx_id HAVING count(DISTINCT address) = 1)
    JOIN tx_out USING (tx_id) JOIN dated USING (tx_id)
    WHERE funder NOT IN (SELECT address FROM watchlist)
    GROUP BY ALL HAVING bool_or(address = funder) AND count(DISTINCT address) >= 5
),
recipients AS (
    SELECT funder, address, count(DISTINCT month) AS months
    FROM batches JOIN tx_out USING (tx_id) WHERE address <> funder GROUP BY ALL
),
usual_days AS (
    SELECT DISTINCT ON (funder) funder, day AS usual_day, count(*) AS on_day
    FROM batches GROUP BY funder, day ORDER BY funder, on_day DESC, day
)
SELECT funder AS address, count(*) AS batches, count(DISTINCT month) AS months,
       (SELECT count(*) FROM recipients r WHERE r.funder = b.funder) AS recipients,
       (SELECT avg((r.months >= 2)::INT) FROM recipients r WHERE r.funder = b.funder) AS repeat_share,
       usual_day::INT AS usual_day, on_day / count(*) AS usual_day_share
FROM batches b JOIN usual_days USING (funder)
GROUP BY funder, usual_day, on_day HAVING count(DISTINCT month) >= 3
