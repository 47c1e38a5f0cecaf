SELECT * FROM vendor_risks
