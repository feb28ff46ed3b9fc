SELECT email, birthYear FROM records
