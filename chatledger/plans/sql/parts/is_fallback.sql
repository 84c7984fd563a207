-- Whether the row's intent says that the bot did not understand.
coalesce(contains(intent, 'Fallback') AND NOT starts_with(intent, 'Fallback'), false)
