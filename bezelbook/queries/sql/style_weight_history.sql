WITH states AS (
    SELECT *, if(edit_kind = 'delete', 'deleted', concat(diamond_wt, '/', diamond_pcs)) AS state
    FROM effective_edits
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY style_code ORDER BY edited_at)
),
periods AS (
    SELECT *, lead(edited_at) OVER (PARTITION BY style_code ORDER BY edited_at) AS valid_to
    FROM changes
)
SELECT
    style_code,
    row_number() OVER (PARTITION BY style_code ORDER BY edited_at)::INTEGER AS version,
    edit_id, diamond_wt, diamond_pcs, edited_at AS valid_from, valid_to
FROM periods
WHERE state <> 'deleted'
