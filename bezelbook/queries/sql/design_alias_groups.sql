WITH RECURSIVE links AS (
    SELECT DISTINCT client_design_code AS client, house_design_code AS house
    FROM design_xref
    WHERE client IS NOT NULL AND house IS NOT NULL
),
reach (house, origin) AS (
    SELECT house, house FROM links
    UNION
    SELECT there.house, origin
    FROM reach JOIN links here USING (house) JOIN links there ON there.client = here.client
    WHERE origin < there.house
),
members AS (SELECT house, min(origin) AS group_code FROM reach GROUP BY ALL),
sizes AS (
    SELECT group_code, count(DISTINCT house) AS house_codes, count(DISTINCT client) AS client_codes
    FROM members JOIN links USING (house)
    GROUP BY ALL
)
SELECT house AS house_design_code, sizes.* FROM members JOIN sizes USING (group_code)
