WITH RECURSIVE edges AS MATERIALIZED (SELECT * FROM payment_edges),
reached(program, address, hops, via) USING KEY (program, address) AS (
    SELECT program, address, 0, NULL::VARCHAR FROM program_addresses
    UNION ALL
    SELECT r.program, dst, min(r.hops) + 1, min(src)
    FROM reached r JOIN edges ON src = r.address
    ANTI JOIN recurring.reached known ON known.program = r.program AND known.address = dst
    GROUP BY r.program, dst
)
SELECT program, wallet, hops, via FROM reached JOIN wallets ON wallet = address
