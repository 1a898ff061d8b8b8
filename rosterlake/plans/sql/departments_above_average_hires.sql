SELECT * FROM above_average_report ORDER BY hired DESC, id
