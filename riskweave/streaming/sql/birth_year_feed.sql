SELECT email, printf('%04d', birthYear) AS birthYear FROM records WHERE filled = 4
