-- The login history without repeats.
SELECT DISTINCT *, epoch_us(send_timestamp) AS sent_us FROM login_history
