"""Reference SQL queries for :mod:`tabsift.plans.flowers`."""

GROUP_MEAN = """
SELECT species, count(*) AS flower_count,
       avg(sepal_length) FILTER (isfinite(sepal_length)) AS sepal_length,
       avg(sepal_width) FILTER (isfinite(sepal_width)) AS sepal_width,
       avg(petal_length) FILTER (isfinite(petal_length)) AS petal_length,
       avg(petal_width) FILTER (isfinite(petal_width)) AS petal_width
FROM flowers WHERE species IS NOT NULL GROUP BY species
"""
