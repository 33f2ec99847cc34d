-- The units with all that the master says about them.
WITH matched AS (
    SELECT
        u.*, master_wt, master_pcs, category,
        (m.style_code IS NULL)::INTEGER AS wrong_style_code,
        (article_code IS DISTINCT FROM 'SET' AND letter <> '' AND EXISTS (
            SELECT 1 FROM master_in_use s
            WHERE s.sku_no = u.style_code
                AND s.party_name = 'Example Retail ' || letter
                AND regexp_full_match(
                    s.sub_group,
                    'ENS (BRACELETE|EARRING|NECKLACE|PENDANT|RING|TANMANIYA EARRING|TANMANYA)'
                    || '|NECKLET (EARRING|SET)|NLS (EARRING|NECKLACE)|PDS (EARRING|PENDANT)'
                    || '|SET ENS (BANGLE|BRACELET|LADIES RING|MANG TIKKA|NECKLACE|NECKLACE EARRING'
                    || '|NECKLET|NOSEPIN|OVEL BANGLE \(BRC\)|PENDANT|PENDANT EARRING|TANMANYA'
                    || '|TANMANYA EARRING)'
                )
        ))::INTEGER AS checking_set
    FROM order_units u LEFT JOIN master_styles m ON m.style_code = u.style_code
)
SELECT
    *,
    if(wrong_style_code = 1, 'Design number is wrong', nullif(concat_ws(
        ', ',
        if(
            dia_wt BETWEEN 0.97 * master_wt::DECIMAL(28, 4) AND 1.03 * master_wt::DECIMAL(28, 4),
            NULL,
            'Dia Wt doesn''t match (±3% tolerance), This is the master diamond weight '
            || coalesce(regexp_replace(master_wt::VARCHAR, '0{1,3}$', ''), 'nan')
        ),
        if(
            dia_pcs = master_pcs,
            NULL,
            'Diamond Pieces didn''t match, This is the master diamond pieces '
            || coalesce(master_pcs::VARCHAR, 'nan')
        ),
        if(category = 'BANGLE', 'PLEASE CHECK BANGLE SIZE', NULL)
    ), '')) AS error,
    coalesce(if(checking_set = 1 AND merged_set = 0, ' MAKE ONLY ' || MAP {
        'BLT': 'BRACELET', 'BNG': 'BANGLE', 'ERG': 'EARRING', 'NKL': 'NECKLACE', 'NLS': 'NECKLACE',
        'PDC': 'PENDANT', 'PDT': 'PENDANT', 'RNG': 'RING'
    }[article_code], NULL), '') AS make_only,
    certificate || if(category ILIKE '%bangle%' AND variant = 'B2', ' NEED CERTIFICATE OF PAIR', '')
        AS customer_production_instruction
FROM matched
