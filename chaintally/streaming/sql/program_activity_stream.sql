SELECT program, time_bucket(INTERVAL 6 HOUR, tx_time) - to_hours(back) AS window_start,
       count(*) AS outputs, sum(value) AS total, max(value)::DECIMAL(38, 0) AS largest
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back
      FROM tx_out JOIN program_addresses USING (address) JOIN dated USING (tx_id))
GROUP BY ALL
