SELECT * FROM award_schedule
