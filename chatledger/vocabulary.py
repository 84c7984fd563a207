"""Constants used by the log format and the published records."""

# Log types, in the order in which they occur within one exchange.
USER_REQUEST = "dialogflow_request"
WEBHOOK_REQUEST = "conversation_request"
WEBHOOK_RESPONSE = "conversation_response"
AGENT_RESPONSE = "dialogflow_response"
EXCHANGE_ORDER = (USER_REQUEST, WEBHOOK_REQUEST, WEBHOOK_RESPONSE, AGENT_RESPONSE)
WEBHOOK_ERROR = "dialogflow_fulfillment_error_response"

# Sent automatically by the chat widget to start a conversation.
GREETING_EVENT = "WELCOME"
GREETING_MESSAGE = "hi"

# Intents with special handling, and the keyword that identifies a fallback intent.
ESCALATION_INTENT = "customer.support"
FEEDBACK_INTENT = "User Feedback"
FALLBACK_KEYWORD = "Fallback"

# Channels, and sentinels for unknown values.
SITE_ORIGIN = "SITE"
MESSAGING_ORIGIN = "BM"
UNKNOWN_SHOPPER = "undefined"
UNRATED = -1

# Names of the two output tables and their export directories.
SUMMARIES = "analytic_records"
TRANSCRIPTS = "conversation_records"

# Name of the table of flattened log rows.
NORMALIZED_LOGS = "normalized_logs"
