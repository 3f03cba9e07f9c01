SELECT program, role, address, count(*) AS line_count,
       EXISTS (FROM rules r WHERE r.program = l.program AND r.role = l.role) AS has_rule,
       (SELECT count(*) - 1 FROM watchlist w WHERE w.address = l.address) AS other_listings,
       (SELECT count(*) FROM tx_out o WHERE o.address = l.address) AS outputs
FROM listed_lines l GROUP BY program, role, address
