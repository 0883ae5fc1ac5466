SELECT g.customer_identifier, count(DISTINCT g.final_postal_code) AS codes,
       list(DISTINCT g.final_postal_code ORDER BY g.final_postal_code)
           FILTER (WHERE g.final_postal_code IS NOT NULL) AS postal_codes,
       g.customer_identifier IN (SELECT customer_identifier FROM app_users
                                 WHERE customer_identifier IS NOT NULL) AS matched_user
FROM user_geolocation g
GROUP BY g.customer_identifier
HAVING count(DISTINCT g.final_postal_code) >= 2
