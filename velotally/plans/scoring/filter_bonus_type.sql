-- uses: match_awards
SELECT * FROM match_awards WHERE award_type = 'Zeit'
