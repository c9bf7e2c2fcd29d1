-- Every message of the four topics by topic and UTC arrival day.
SELECT 'register_topic' AS topic, strftime(arrival AT TIME ZONE 'UTC', '%Y%m%d') AS dt, value FROM register_feed
UNION ALL SELECT 'qz_log', strftime(arrival AT TIME ZONE 'UTC', '%Y%m%d'), value FROM quiz_feed
UNION ALL SELECT 'page_topic', strftime(arrival AT TIME ZONE 'UTC', '%Y%m%d'), value FROM page_feed
UNION ALL SELECT 'course_learn', strftime(arrival AT TIME ZONE 'UTC', '%Y%m%d'), value FROM video_feed
