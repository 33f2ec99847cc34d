-- The decoded rows with their karat and where it comes from.
WITH compact AS (
    SELECT *, list_transform(
        [coalesce(kt, ''), coalesce(metal, ''), id],
        lambda text: replace(regexp_replace(upper(text), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ' ', '')
    ) AS texts
    FROM decoded_rows
),
guessed AS (
    SELECT *, list_transform(texts, lambda text: CASE
        WHEN contains(text, '18K') OR contains(text, 'GA18') THEN '18KT'
        WHEN contains(text, '14K') OR contains(text, 'GA14') THEN '14KT'
        WHEN contains(text, '9K') OR contains(text, 'GA09') THEN '9KT'
        WHEN contains(text, 'PT') THEN 'PT95'
        WHEN contains(text, 'S925') OR contains(text, 'S999') THEN 'SILVER'
        ELSE ''
    END) AS guesses
    FROM compact
)
SELECT
    *,
    CASE
        WHEN kt <> '' THEN 'cell'
        WHEN guesses[2] <> '' THEN 'metal'
        WHEN guesses[3] <> '' THEN 'item'
        ELSE 'none'
    END AS karat_source,
    CASE karat_source WHEN 'cell' THEN texts[1] WHEN 'metal' THEN guesses[2] ELSE guesses[3] END
        AS taken,
    CASE
        WHEN regexp_full_match(taken, '(9|14|18)(K|KT)?') THEN rtrim(taken, 'KT') || 'KT'
        WHEN taken IN ('GA18', 'GA14', 'GA09') THEN right(taken, 2) || 'KT'
        WHEN left(taken, 7) IN ('GAWHI18', 'GAWHI14') THEN substr(taken, 6, 2) || 'KT'
        WHEN contains(taken, 'PT95') THEN 'PT95'
        WHEN taken IN ('S925', 'S999') THEN 'SILVER'
        ELSE taken
    END AS karat
FROM guessed
