SELECT * FROM (${appended_reports})
