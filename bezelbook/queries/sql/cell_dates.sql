-- Every such text that is a date, with its value.
SELECT
    cell,
    try_strptime(
        trim(cell, ' '),
        ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d-%m-%Y', '%d/%m/%Y', '%d.%m.%Y', '%d-%b-%Y']
    )::DATE AS day
FROM date_cells
WHERE day IS NOT NULL AND regexp_full_match(
    trim(cell, ' '), '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?[-/.](\d\d?|[A-Za-z]{3})[-/.]\d{4}'
)
