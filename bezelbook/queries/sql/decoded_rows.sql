-- The rows with all that their item code, article and target date say.
WITH fields AS (
    SELECT
        *,
        coalesce(item_id, '') AS id,
        substr(id, 12, 2) AS size_code,
        if(length(id) >= 15, substr(id, 14, 2), '') AS variant,
        right(id, 2) AS quality_group
    FROM rows_to_decode
)
SELECT
    fields.*,
    MAP {
        '2': 'GA22', '3': 'GA23', '4': 'GA24(99.9)', '6': 'GA24(99.5)', '7': 'GA14', '8': 'GA18',
        '9': 'GA09', 'A': 'S925', 'P': 'PT95', 'S': 'S999', 'W': 'GAWHI18KT', 'Y': 'GAWHI14KT',
        'Z': 'GAWHI9KT'
    }[left(id, 1)] AS metal,
    coalesce(MAP {
        '2': '22KT', '3': '23KT', '4': '24KT', '6': '24KT', '7': '14KT', '8': '18KT', '9': '9KT'
    }[left(id, 1)], metal, '') AS purity,
    coalesce(
        MAP {'R': 'P', 'U': 'PY', 'V': 'YW', 'X': 'PW', 'Z': 'PYW'}[substr(id, 16, 1)],
        nullif(substr(id, 16, 1), '')
    ) AS tone,
    coalesce(MAP {
        'BB': 'VVS-EF', 'BC': 'VVS-GH', 'BD': 'VVS-IJ', 'EC': 'VS-GH', 'ED': 'VS-IJ',
        'HC': 'SI-GH', 'HD': 'SI-JK'
    }[quality_group], 'UNKNOWN') AS grade,
    coalesce(MAP {
        'BB': 'C', 'BC': 'D', 'BD': 'Z', 'EC': 'E', 'ED': 'X', 'HC': 'G', 'HD': 'F'
    }[quality_group], '') AS letter,
    'IGI CERT-(' || grade || '), HALLMARK (STAMPING ON BOTH PART)' AS certificate,
    CASE
        WHEN article_code = 'RNG' THEN MAP {
            'A1': '04', 'A2': '06', 'A3': '07', 'A4': '09', 'A5': '10', 'A6': '12', 'A7': '13',
            'A8': '15', 'A9': '17', 'B1': '18', 'B2': '20', 'B3': '21', 'B4': '23', 'B5': '24',
            'B6': '26', 'B7': '28', 'B8': '29', 'B9': '31', 'C1': '32'
        }[size_code]
        WHEN article_code IN ('BNG', 'BAG') THEN MAP {
            'A8': 'FS', 'B6': '2.4 OPN', 'B8': '2.6 AANI', 'B9': '2.7 AANI', 'C1': '2.8 AANI'
        }[size_code]
        WHEN article_code IN ('BRC', 'BAN', 'BLT') THEN MAP {
            'A5': '6 INCH', 'A6': '6.5 INCH ', 'A7': '7 INCH', 'A8': 'FS', 'A9': '8 INCH',
            'B1': '8.5 INCH', 'B2': '9 INCH', 'B3': '9.5', 'B6': '2.4 OPN', 'B8': '2.6 AANI',
            'B9': '2.7 AANI', 'C1': '2.8 AANI', 'E2': '2.2 OPN', 'E3': '2.3 OPN',
            'E4': '2.4 OPN', 'E5': '2.6 OPN'
        }[size_code]
        WHEN article_code IN ('MSR', 'PDC')
            THEN MAP {'A8': '16', 'B1': '18', 'B3': '20', 'B5': '22'}[size_code]
    END AS listed_size,
    CASE article_code
        WHEN 'PDC' THEN coalesce(listed_size, '') || ' INCH'
        WHEN 'ERG' THEN if(variant IN ('71', '76'), '', variant)
        ELSE coalesce(listed_size, '')
    END AS item_size,
    day AS delivery_day,
    strftime(day, '%d-%m-%Y') AS expected_delivery_date,
    strftime(day - 5, '%d-%m-%Y') AS production_delivery_date
FROM fields LEFT JOIN cell_dates ON cell = target_date
