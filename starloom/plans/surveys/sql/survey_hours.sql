SELECT DISTINCT date_sk, hoursofday FROM survey_response
