WITH RECURSIVE parents AS MATERIALIZED (
    SELECT p.program, p.tx_id, first(made_by ORDER BY value DESC, made_by) AS parent_tx_id
    FROM program_tx_ids p
    LEFT JOIN (SELECT * FROM spent_outputs JOIN program_addresses USING (address)) s
      ON s.program = p.program AND s.tx_id = p.tx_id AND made_by < p.tx_id
    GROUP BY ALL
),
lines AS (
    SELECT *, tx_id AS root_tx_id, 0::BIGINT AS depth FROM parents WHERE parent_tx_id IS NULL
    UNION ALL
    SELECT p.*, root_tx_id, depth + 1
    FROM lines l JOIN parents p ON p.program = l.program AND p.parent_tx_id = l.tx_id
)
SELECT * FROM lines
