-- Events of the behavioural actions only, matched exactly.
SELECT * FROM activity_logs WHERE Action_Type IN ('Content_Study', 'Video_Watch', 'Assessment_Start', 'Assessment_Submit', 'Assignment_Start', 'Assignment_Submit', 'Synchronous_Join', 'Synchronous_Leave', 'Forum_View', 'Forum_Post', 'Feedback_Review', 'Dashboard_View', 'Grade_Check', 'Resource_Download', 'Page_Navigation')
