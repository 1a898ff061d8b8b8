SELECT * FROM hired_employees
