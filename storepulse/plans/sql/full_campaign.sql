-- uses: personalized_recommendations, merchandising_report
SELECT userid, 'full_crew' AS agent_type, productid,
       list_contains((SELECT productids FROM merchandising_report), productid) AS pick_promoted,
       (SELECT recommendation FROM merchandising_report) AS promotion
FROM personalized_recommendations
