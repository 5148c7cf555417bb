-- The provider's replies whose body is a JSON object.
SELECT * FROM provider_replies WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'
