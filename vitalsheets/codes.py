"""The coded values of the medical information system that the jobs depend on."""

# cert.c_kind: the general death register, as opposed to the perinatal one.
DEATH_JOURNAL = 2

# cert.sex
FEMALE = 0
MALE = 1

# cert.status of a certificate that has yet to be replaced by a final one.
PRELIMINARY = "предварительное"

# death_content.dir_place: scene of accident, ambulance, hospital, home, elsewhere.
KNOWN_PLACES = ("1", "2", "3", "4", "5")
AMBULANCE_PLACE = "2"
HOSPITAL_PLACE = "3"

# death_cause.code: the causal chain runs from the immediate cause (1) to the underlying cause (3).
# Line 4 holds the external cause and line 5 any other conditions.
CHAIN_LINES = (1, 2, 3)
DISPLAYED_LINES = (1, 2, 3, 4, 5)

# address.kind
REGISTERED_ADDRESS = 0
ACTUAL_ADDRESS = 1

# registration.register_purpose_id values that register a person with their serving clinic.
SERVING_PURPOSES = (100961855, 100961856, 113772191)

# hosp_history.hosp_result
STAY_DISCHARGED = 92094101
STAY_TRANSFERRED = 92094133
STAY_DIED = 92094160
