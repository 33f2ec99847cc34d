-- The decoded lines with their set flag and stamp.
SELECT
    *,
    coalesce(
        (article_code ILIKE '%set%' OR sub_product_code ILIKE '%set%')
        AND regexp_matches(ext_item_id, '\+|[\pL\pN_][\s\pZ]*&[\s\pZ]*[\pL\pN_]'),
        false
    )::INTEGER AS merged_set,
    purity || ', ' || letter
    || if(article_code = 'SET' AND merged_set = 1, '-SET DIA.WT, SET CS.WT', '-DIA.WT,CS.WT')
        AS stamp_instruction
FROM decoded_rows
