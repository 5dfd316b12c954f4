-- Synthetic employee master (DuckDB): CTE gen_emp, same keyed draws as the generator.
WITH nums AS (
  SELECT range AS k FROM range(1, (SELECT count(DISTINCT emp_id) FROM employees) + 1)
), gen_emp AS (
  SELECT printf('E%03d', k) AS emp_id,
         ['Ada','Bram','Cleo','Dario','Esme','Farid','Greta','Hugo','Ines','Jonas','Kira','Luca','Mila','Nico','Oona','Pavel'][
           floor(('0x' || substr(md5('42:' || k::VARCHAR || ':first'), 1, 8))::BIGINT / 4294967296 * 16)::INT + 1]
         || ' ' ||
         ['Arden','Brook','Castell','Dunmore','Ellery','Fenwick','Garrow','Hale','Ivers','Jessop','Kerr','Lindqvist','Moreau','Norcott','Okafor','Pryce'][
           floor(('0x' || substr(md5('42:' || k::VARCHAR || ':last'), 1, 8))::BIGINT / 4294967296 * 16)::INT + 1] AS name,
         ['North','South','East','West'][
           floor(('0x' || substr(md5('42:' || k::VARCHAR || ':region'), 1, 8))::BIGINT / 4294967296 * 4)::INT + 1] AS region,
         ['SDR','AE','Manager'][
           floor(('0x' || substr(md5('42:' || k::VARCHAR || ':role'), 1, 8))::BIGINT / 4294967296 * 3)::INT + 1] AS role
  FROM nums
), gen_months AS (
  SELECT e.emp_id, e.role, m.month,
         CASE e.role WHEN 'SDR' THEN 20000.0 WHEN 'AE' THEN 40000.0 ELSE 80000.0 END AS lo,
         CASE e.role WHEN 'SDR' THEN 35000.0 WHEN 'AE' THEN 70000.0 ELSE 120000.0 END AS hi
  FROM gen_emp e,
       (SELECT unnest(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']) AS month) m
)
