SELECT * FROM above_average_report
