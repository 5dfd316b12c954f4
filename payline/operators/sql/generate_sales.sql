-- include: synthetic_employees
SELECT emp_id, month,
       floor(lo * 0.8 + ('0x' || substr(md5('42:' || emp_id || '|' || month || ':sales'), 1, 8))::BIGINT / 4294967296
             * (hi * 1.3 - lo * 0.8))::DOUBLE AS sales
FROM gen_months
