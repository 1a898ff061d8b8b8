SELECT '20220201' AS stamp, * FROM hired_employees
