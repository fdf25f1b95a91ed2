-- Each message once, with its times in microseconds.
SELECT DISTINCT * EXCLUDE (sent_at, received_at), epoch_us(sent_at) AS sent_us,
       epoch_us(received_at) - epoch_us(sent_at) AS delay_us
FROM result_feed
