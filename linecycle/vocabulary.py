"""Constants for the warehouse's key columns and coded values."""

# A line's ID never changes, a phone number can be reassigned between lines, and a client can own multiple lines.
LINE_ID = "subscriber_id"
MSISDN = "msisdn"
CLIENT_KEY = "client_key"
LINE_MONTH_KEY = (LINE_ID, "period")

# Sentinel keys for clients the warehouse could not identify.
MISSING_CLIENT = -2
UNKNOWN_CLIENTS = (-1, MISSING_CLIENT)

# service
PREPAID = "Prepaid"
POSTPAID = "Postpaid"

# state
ACTIVE = "Active"
TERMINATED = "Termination"

# movement; RETAINED is also a movement_type value
ACTIVATION = "ACTIVACION"
RETAINED = "PERMANECE"
DISCONNECTION = "DESCONEXION"

# movement_type
NEW_LINE = "GROSS ADDS NUEVA"
PORT_IN = "GROSS ADDS PORTACION"
MIGRATION_IN = "GROSS ADDS MIGRACION"
PORT_OUT = "CHURN PORTACION"
MIGRATION_OUT = "CHURN MIGRACION"
INACTIVITY = "CHURN INACTIVIDAD"
VOLUNTARY = "CHURN VOLUNTARIO"
FRAUD = "CHURN FRAUDE"
NOT_GROSS = ("ACTIVACION NO GROSS", "PERMANECE NO GROSS")
GROSS_PREFIX = "GROSS ADDS"
CHURN_PREFIX = "CHURN"

# call direction
OUTGOING = "SALIENTE"
INCOMING = "ENTRANTE"

# This operator's code in the port register and the customer care log.
OWN = "OWN"

# Maps the first character of rfm_segment to its recency-frequency-monetary (RFM) class.
RFM_CLASSES = {"1": "Gross", "2": "Recurrente", "3": "Esporadico", "4": "Sin ingresos"}
