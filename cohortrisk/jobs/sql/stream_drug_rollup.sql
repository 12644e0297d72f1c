SELECT primaryid, drugname, num_drugs, polypharmacy_risk FROM roll_up_drugs
