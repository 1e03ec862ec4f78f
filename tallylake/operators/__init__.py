"""Generic DataFrame operators that are independent of the ticket domain and tolerate heavy key skew."""
