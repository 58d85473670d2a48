-- People left after deleting ages 50 and over; unknown ages stay.
SELECT * FROM people WHERE NOT coalesce(Age >= 50, false)
