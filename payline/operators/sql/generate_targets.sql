-- include: synthetic_employees
SELECT emp_id, month,
       floor(lo + ('0x' || substr(md5('42:' || emp_id || '|' || month || ':target'), 1, 8))::BIGINT / 4294967296 * (hi - lo))::DOUBLE AS target
FROM gen_months
