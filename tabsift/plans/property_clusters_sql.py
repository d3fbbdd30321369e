"""SQL equivalents of the jobs in :mod:`tabsift.plans.property_clusters`."""

NEAREST_ZIP_CENTRE = """
WITH located AS (SELECT * FROM properties_2017 WHERE isfinite(latitude) AND isfinite(longitude)),
centres AS MATERIALIZED (
    SELECT regionidzip AS zip, avg(latitude) AS y, avg(longitude) AS x
    FROM located WHERE regionidzip IS NOT NULL GROUP BY 1),
placed AS (
    SELECT id, first(zip ORDER BY squared, zip) AS nearest_zip, sqrt(min(squared)) AS nearest_distance,
           sqrt(min(squared) FILTER (zip = regionidzip)) AS own_distance
    FROM (SELECT id, regionidzip, zip, pow(latitude - y, 2) + pow(longitude - x, 2) AS squared FROM located, centres)
    GROUP BY id)
SELECT id, regionidzip, nearest_zip, nearest_distance, own_distance FROM properties_2017 LEFT JOIN placed USING (id)
"""
