"""Student questionnaire analysis: mood as a function of course load, perfectionism and their interaction."""
