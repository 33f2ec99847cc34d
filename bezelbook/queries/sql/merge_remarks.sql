WITH noted AS (
    SELECT *, list_transform(
        [
            coalesce(nullif(special_remarks, ''), alt_remarks, ''),
            coalesce(nullif(alt_remarks, ''), special_remarks, '')
        ],
        lambda text: CASE
            WHEN contains(lower(text), lower(note)) THEN text
            WHEN text = '' THEN note
            ELSE text || ' ' || note
        END
    ) AS texts
    FROM (SELECT *, 'MAINTAIN DIA.WT- 0.03 CTS,DIA TOL (+ - 3%),' AS note FROM union_order_books)
)
SELECT batch_id, book_id, row_no, texts[1] AS item_ref_no, texts[2] AS remarks FROM noted
