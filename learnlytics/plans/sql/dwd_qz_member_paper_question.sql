-- The answer fact with null integers as 0 and score rounded.
SELECT
    coalesce(userid, 0) AS userid, coalesce(paperviewid, 0) AS paperviewid, coalesce(chapterid, 0) AS chapterid,
    coalesce(sitecourseid, 0) AS sitecourseid, coalesce(questionid, 0) AS questionid, coalesce(majorid, 0) AS majorid,
    useranswer, istrue, lasttime, opertype, coalesce(paperid, 0) AS paperid, coalesce(spendtime, 0) AS spendtime,
    TRY_CAST(score AS DECIMAL(4,1)) AS score, CAST(coalesce(question_answer, 0) AS INTEGER) AS question_answer, dt, dn
FROM paper_answers
