-- Who opened each interaction.
SELECT Interaction_ID, Student_ID, Interaction_Type,
  CASE WHEN Interaction_Type IN ('Teacher_Feedback', 'Progress_Alert', 'Office_Hours_Invite') THEN 'Teacher'
       WHEN Interaction_Type IN ('Direct_Message', 'Help_Request', 'Peer_Comment') THEN 'Student' END AS sender_role
FROM interaction_metadata
