WITH fitted AS (
    SELECT *, coalesce(MAP {
        '70': '70 (USE TAR)', '72': '72 (USE SOUTH SCREW)', '75': '75 (FULL BALI)',
        'A1': 'Prefix_A1', 'A2': 'Prefix_A2', 'B1': 'QUANTITY FOR SINGLE BANGLE (MAKE SINGLE PCS)',
        'B2': '[QUANTITY FOR PAIR BANGLE, MAKE PAIR]'
    }[variant], '') AS fitting,
    if(article_code = 'MSR', ' WITH CHAIN', '')
    || if(article_code = 'PDC' OR sub_product_code IN ('PDC', 'NECKLACE SET'), ' WITH CHAIN', '')
        AS chains
    FROM checked_units
)
SELECT
    book_id, row_no, part_no,
    if(article_code IN ('ERG', 'NSO', 'NSP'), fitting || ' ', '')
    || if(merged_set = 1, 'MAINTAIN SET DIA.WT- ', 'MAINTAIN DIA.WT- ')
    || regexp_replace(dia_wt::VARCHAR, '0{1,3}$', '') || ' CTS, DIA TOL (+ - 3%)'
    || if(chains = '' AND category ILIKE '%necklace%', ' WITH CHAIN', chains)
    || if(category ILIKE '%bangle%' AND variant IN ('B1', 'B2'), ' ' || fitting, '')
    || make_only AS remarks,
    customer_production_instruction
FROM fitted
