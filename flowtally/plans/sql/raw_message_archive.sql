-- Every message row with a value, archived as one line each (copies included).
SELECT value FROM flow_messages WHERE value IS NOT NULL
