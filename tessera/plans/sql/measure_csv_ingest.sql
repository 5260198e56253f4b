SELECT file, line_no, status, breed, height, weight, age FROM ({parsed})
