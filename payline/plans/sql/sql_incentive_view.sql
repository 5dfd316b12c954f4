-- include: sql_views_base
SELECT * FROM inc_view
