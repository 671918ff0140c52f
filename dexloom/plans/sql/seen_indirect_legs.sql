SELECT leg.*, round(other_amount::DOUBLE * price_raw)::DECIMAL(38, 0) AS amount_native
FROM {{seen_legs}} AS leg JOIN {{seen_quotes}} AS q ON q.build = leg.build AND q.token = leg.other
WHERE is_significant AND other <> {{NATIVE}} AND leg.token IS DISTINCT FROM {{NATIVE}}
