-- Each feed record with its body as JSON (j) and the message in it (m).
SELECT *, j -> '$.messages' AS m
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS j FROM message_feed)
