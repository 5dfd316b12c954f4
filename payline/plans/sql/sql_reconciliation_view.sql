-- include: sql_views_base
SELECT * FROM rec_view
